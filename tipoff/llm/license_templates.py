"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license; ``tolerance`` is the fraction of words that may differ.

    Matches of a *base* phrase are always reported. When other templates match the same passage,
    such as two related licenses, only the best match is reported.
    """

    label: str
    text: str
    tolerance: float = 0.0
    is_base: bool = False


BASE_PHRASES = (
    Template("cc-by", "CC BY", is_base=True),
    Template("gpl", "General Public License", is_base=True),
    Template("reserved", "All rights reserved", is_base=True),
)

# License names must match exactly, since different licenses' names can differ by a single word.
NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation"""

# Grant clauses of standard notices, fuzzy-matched because authors adapt the names and numbering.
NOTICES = tuple(
    Template(label, text, tolerance=0.2)
    for label, text in {
        "agpl": _GNU_GRANT.format("Affero General"),
        "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
            use this file except in compliance with the License. You may obtain a copy of the
            License at""",
        "bsd-2-clause": _BSD_CONDITIONS,
        "bsd-3-clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names
            of its contributors may be used to endorse or promote products derived from this
            software without specific prior written permission.""",
        "gpl": _GNU_GRANT.format("General"),
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted, provided that the above copyright notice and
            this permission notice appear in all copies.""",
        "lgpl": _GNU_GRANT.format("Lesser General"),
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
            to permit persons to whom the Software is furnished to do so, subject to the following
            conditions""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
            2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain.
            Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
            software, either in source code form or as a compiled binary, for any purpose,
            commercial or non-commercial, and by any means.""",
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES)
