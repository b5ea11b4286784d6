"""Normalize person and company names so that spelling variants match."""

import unicodedata
from functools import reduce

from watchlist_spark.functions.sql import literal

# Transliterations of Cyrillic and Greek letters, and of Latin letters that don't decompose to a-z plus an accent.
_CYRILLIC = """а:a б:b в:v г:g ґ:g д:d ђ:dj е:e є:ye ж:zh з:z и:i і:i ј:j к:k л:l љ:lj м:m н:n њ:nj о:o п:p
    р:r с:s т:t ћ:c у:u ф:f х:h ц:ts ч:ch џ:dz ш:sh щ:shch ъ: ы:y ь: э:e ю:yu я:ya"""
_GREEK = """α:a β:v γ:g δ:d ε:e ζ:z η:i θ:th ι:i κ:k λ:l μ:m ν:n ξ:x ο:o π:p ρ:r σ:s ς:s τ:t υ:y φ:f χ:ch
    ψ:ps ω:o"""
_LATIN = "æ:ae ð:d đ:d ħ:h ı:i ł:l ø:o œ:oe ß:ss þ:th"
TRANSLITERATION_MAP = dict(
    pair.split(":") for pair in f"{_CYRILLIC} {_GREEK} {_LATIN}".split()
)

# Regex substitutions that unify spellings that sound alike across common romanisations. Applied in order.
PHONETIC_RULES = (
    ("kh", "h"),
    ("ph", "f"),
    ("th", "t"),
    ("x", "ks"),
    ("shch|t?sch|t?ch|sh|zh|t?z|ts|c(?=[eiy])", "s"),
    ("[cq]", "k"),
    ("w", "v"),
    ("[aeiouyj]+", "a"),
    (r"(\p{L})\1++", "$1"),
    (r"f\b", "v"),
)

APOSTROPHE = "'"


def words(name: str) -> str:
    """Split a name into lowercase alphanumeric tokens."""
    token_pattern = literal(r"[\p{L}0-9]+")
    return f"regexp_extract_all(lower({name}), {token_pattern}, 0)"


def normalize_name(name: str) -> str:
    """Lowercase a name and join its tokens with single spaces, dropping punctuation."""
    return f"array_join({words(name)}, ' ')"


def name_key(name: str) -> str:
    """Build a match key that ignores case, punctuation and word order."""
    return token_sort_key(words(name))


def token_sort_key(tokens: str) -> str:
    return f"array_join(sort_array({tokens}), ' ')"


def romanised(name: str) -> str:
    """Lowercase a name, strip accents and apostrophes, and transliterate Cyrillic and Greek to Latin."""
    strip_pattern = literal(rf"[\p{{M}}{APOSTROPHE}’]")
    unaccented = _translate(
        f"regexp_replace(lower({name}), {strip_pattern}, '')", _build_accent_map()
    )
    replacements = {
        letter: latin
        for letter, latin in TRANSLITERATION_MAP.items()
        if len(latin) != 1
    }
    replaced = reduce(
        lambda expr, pair: f"replace({expr}, '{pair[0]}', '{pair[1]}')",
        replacements.items(),
        unaccented,
    )
    transliterated = _translate(
        replaced,
        {
            letter: latin
            for letter, latin in TRANSLITERATION_MAP.items()
            if letter not in replacements
        },
    )
    return f"IF(octet_length({name}) = length({name}), replace(lower({name}), {literal(APOSTROPHE)}), {transliterated})"


def phonetic_codes(latin_tokens: str) -> str:
    """Map an array of romanised tokens to phonetic codes, leaving initials unchanged."""
    encoded = reduce(
        lambda expr, rule: f"regexp_replace({expr}, {literal(rule[0])}, {literal(rule[1])})",
        PHONETIC_RULES,
        f"array_join({latin_tokens}, ' ')",
    )
    return f"zip_with({latin_tokens}, split({encoded}, ' '), (word, sound) -> IF(length(word) = 1, word, sound))"


def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase Latin, Greek and Cyrillic letters to their base letters."""
    letters = (
        chr(code_point) for code_point in [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)]
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


def _translate(expr: str, char_map: dict[str, str]) -> str:
    return f"translate({expr}, {literal(''.join(char_map))}, {literal(''.join(char_map.values()))})"
