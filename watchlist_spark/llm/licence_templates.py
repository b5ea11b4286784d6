"""Notice templates for common licences. Labels are lowercase SPDX ids."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice. Key phrases, in double braces, must match exactly; the rest is fuzzy-matched."""

    label: str
    text: str


# Generic phrases that identify a licence family.
BASE_TEMPLATES = (
    Template("cc-by", "{{CC BY}}"),
    Template("gpl", "{{General Public License}}"),
    Template("reserved", "{{All rights reserved}}"),
)

_GNU_NAMES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

_GNU_NOTICES = (
    "the {{%s, version %s}}",
    "is free software: you can {{redistribute it}} and/or modify it under the terms of the {{%s}} as published by "
    "the Free Software Foundation, either {{version %s}} of the License, or (at your option) any later version.",
)

_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CLAUSES = (
    "{{Redistribution and use in source and binary forms}}, with or without modification, are permitted provided "
    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. 2. {{Redistributions in binary form}} must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with "
)

TEMPLATES = (
    *BASE_TEMPLATES,
    Template("mit", "{{MIT License}}"),
    Template(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {{without restriction}}, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template("apache-2.0", "{{Apache License, Version 2.0}}"),
    Template("apache-2.0", "{{Apache License 2.0}}"),
    Template("mpl-2.0", "{{Mozilla Public License, Version 2.0}}"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}.",
    ),
    Template(
        "bsd-2-clause", _BSD_CLAUSES + "{{the distribution. This software is provided}}"
    ),
    Template(
        "bsd-3-clause",
        _BSD_CLAUSES
        + "the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to {{endorse or promote products}} derived from this software without specific "
        "prior written permission.",
    ),
    Template(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose {{with or without "
        "fee}} is hereby granted, provided that the above copyright notice and this permission notice {{appear in "
        "all copies}}.",
    ),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}.",
    ),
    Template("cc0-1.0", "{{CC0 1.0}}"),
    *(
        Template(label, notice % name_and_version)
        for label, name_and_version in _GNU_NAMES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"cc-{terms}-{version}", "{{" + f"{name} {version}" + "}}")
        for terms, title in _CREATIVE_COMMONS_NAMES.items()
        for name in (f"CC {terms}", f"Creative Commons {title}")
        for version in ("3.0", "4.0")
    ),
    *(
        Template(label, "{{SPDX-License-Identifier: " + label + "}}")
        for label in (
            "mit",
            "apache-2.0",
            "mpl-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
            "unlicense",
            *_GNU_NAMES,
        )
    ),
)
