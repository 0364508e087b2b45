"""Text templates for common public licenses and the notices that refer to them."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text, its SPDX ID if it has one, and the words that a match must contain."""

    license: str
    category: str
    text: str
    required: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_MIT_TEXT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""

_ISC_TEXT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""

_BSD_TEXT = """
    All rights reserved. Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_NO_ENDORSEMENT_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""

_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
"""

_UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)

_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    Public License as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.
"""

_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

TEMPLATES = (
    Template("MIT", "permissive", _MIT_TEXT),
    Template("MIT", "permissive", "under the MIT License", "MIT"),
    Template("ISC", "permissive", _ISC_TEXT),
    Template("BSD-2-Clause", "permissive", _BSD_TEXT),
    Template(
        "BSD-3-Clause", "permissive", _BSD_TEXT + _NO_ENDORSEMENT_CLAUSE, "endorse"
    ),
    Template("Apache-2.0", "permissive", _APACHE_HEADER, "Apache 2"),
    Template(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0", "Apache 2"
    ),
    Template("MPL-2.0", "copyleft", _MPL_HEADER, "Mozilla 2"),
    Template("Unlicense", "public_domain", _UNLICENSE_TEXT, "unencumbered"),
    Template("CC0-1.0", "public_domain", "CC0 1.0 Universal", "CC0"),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved"),
    *(
        Template(
            spdx,
            "copyleft",
            notice.format(name=name, version=version),
            f"{name} {version}",
        )
        for spdx, name, version in _GNU_LICENSES
        for notice in (
            _GNU_HEADER,
            "under the GNU {name} Public License, version {version}",
        )
    ),
    *(
        Template(f"CC-{code}-4.0", category, f"licensed under {name} 4.0", f"{name} 4")
        for code, terms, category in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
)
