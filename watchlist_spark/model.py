"""The watchlist data model: columns, their types and source field mappings."""

TableSchema = dict[str, str]
"""Mapping of column name to Spark SQL type, in table order."""

# The source tag on every extracted entity, and the name and title of the consolidated dataset.
SOURCE = "watchlist"
CONSOLIDATED_DATASET = "default"
CONSOLIDATED_TITLE = "Watchlist Default"

# Delimiter for multi-valued fields.
VALUE_SEPARATOR = "; "

# Maps each statement property to its standard column.
PROP_COLUMNS = {
    "name": "name",
    "alias": "alias",
    "previousName": "alias",
    "weakAlias": "alias",
    "country": "country",
    "birthDate": "birth_date",
    "nationality": "nationality",
    "position": "position",
    "registrationNumber": "registration_number",
    "topics": "topics",
    "program": "sanction_program",
    "description": "description",
    "sourceUrl": "source_url",
    "legalForm": "legal_form",
    "incorporationDate": "incorporation_date",
    "address": "address",
    "phone": "phone",
    "email": "email",
    "website": "website",
}
MULTI_VALUE_COLUMNS = tuple(
    dict.fromkeys(c for c in PROP_COLUMNS.values() if c != "name")
)

# The string columns of an entity table, in table order.
STANDARD_COLUMNS = tuple(
    """name source dataset dataset_title entity_type entity_id alias country birth_date
    nationality position registration_number topics sanction_program description last_updated
    source_url legal_form incorporation_date address phone email website""".split()
)

# last_updated changes with every publication, so it is excluded from row comparisons.
COMPARED_COLUMNS = tuple(c for c in STANDARD_COLUMNS if c != "last_updated")

# The leading columns of a unified file, and the columns the catalog supplies for every entity.
CORE_COLUMNS = (
    "source",
    "dataset",
    "dataset_title",
    "name",
    "entity_id",
    "entity_type",
)
CATALOG_COLUMNS = ("source", "dataset", "dataset_title", "last_updated")

# Column names that publishers use for the entity id.
ID_ALIASES = tuple(
    """id entityid entity_id record_id recordid uid uuid identifier person_id personid
    individual_id individualid subject_id subjectid target_id targetid""".split()
)

# Candidate key columns for an incremental load, in order of preference.
KEY_CANDIDATES = ("id", "entity_id", "record_id", "uid", "uuid")

# Catalog resource names for a list's wide CSV and nested JSON formats.
CSV_RESOURCE = "targets.simple.csv"
JSON_RESOURCE = "entities.ftm.json"

LOAD_MODES = ("replace", "append", "incremental")

# A file with more invalid rows than this fails its nightly load.
MAX_ERRORS = 100

STANDARD_SCHEMA: TableSchema = dict.fromkeys(STANDARD_COLUMNS, "string")
TYPED_SCHEMA: TableSchema = {
    "list_number": "int",
    "tax_number": "bigint",
    "penalty_amount": "double",
    "is_active": "boolean",
}
ENTITY_SCHEMA: TableSchema = STANDARD_SCHEMA | TYPED_SCHEMA

# Nightly files may include remarks; category tables have a review tier that no file supplies.
FILE_DROP_SCHEMA: TableSchema = ENTITY_SCHEMA | {"remarks": "string"}
CATEGORY_SCHEMA: TableSchema = ENTITY_SCHEMA | {"review_tier": "int"}

SYSTEM_COLUMNS = ("object_key", "created_at", "updated_at")

# Optional lineage columns in a published file: each row's source catalog entry and record. Loads preserve them.
ORIGIN_COLUMNS = ("_catalog_pos", "_record_no")

# Holds the raw text of a file-drop record that can't be parsed into fields.
MALFORMED_COLUMN = "_malformed"

RESERVED_COLUMNS = (*SYSTEM_COLUMNS, "table_name", "folder", "file_name", "row_no")


def escape_reserved_column(column: str) -> str:
    """Append ``_`` to a source column name if the loader reserves that name."""
    return column + "_" if column in RESERVED_COLUMNS else column


def unescape_reserved_column(column: str) -> str:
    """Restore a column name escaped by ``escape_reserved_column``."""
    return (
        column[:-1]
        if column.endswith("_") and column[:-1] in RESERVED_COLUMNS
        else column
    )


def with_system_columns(schema: TableSchema) -> TableSchema:
    """Return the full schema of a loaded table: surrogate key, data columns and audit timestamps."""
    return {
        "object_key": "bigint",
        **schema,
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    }


def data_columns(schema: TableSchema) -> TableSchema:
    """Return the schema without its system columns."""
    return {
        name: data_type
        for name, data_type in schema.items()
        if name not in SYSTEM_COLUMNS
    }


def key_column(schema: TableSchema) -> str:
    """Return the key for an incremental load: an id column, else the first column, or '' for an empty schema."""
    return next((name for name in (*KEY_CANDIDATES, *schema) if name in schema), "")
