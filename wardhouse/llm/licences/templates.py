"""Templates for licence notices and for negative examples that resemble them."""

from __future__ import annotations

# Sentence templates that declare a licence.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
)

# Licence names as they appear in notices, by licence family.
LICENCE_NAMES = {
    "mit": ("the MIT License", "MIT", "the Expat License"),
    "apache": ("the Apache License, Version 2.0", "the Apache License", "Apache 2.0"),
    "bsd": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "isc": ("the ISC License", "ISC"),
    "mpl": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL 2.0",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv3",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
    ),
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": ("CC0 1.0", "CC0", "the Unlicense"),
}

# SPDX identifiers, by licence family.
SPDX_IDENTIFIERS = {
    "mit": ("MIT",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "isc": ("ISC",),
    "mpl": ("MPL-2.0",),
    "gpl": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "lgpl": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "agpl": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc-by-nd": ("CC-BY-ND-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive excerpts from the published licence texts and standard headers, by licence family.
LICENCE_EXCERPTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "apache": (
        "you may not use this file except in compliance with the License",
        'software distributed under the License is distributed on an "AS IS" BASIS',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "gpl": ("it under the terms of the GNU General Public License as published by",),
    "lgpl": (
        "it under the terms of the GNU Lesser General Public License as published by",
    ),
    "agpl": (
        "it under the terms of the GNU Affero General Public License as published by",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Synthetic examples for the unknown class: template fillers that are not known licences, and
# sentences that use licence vocabulary without granting a licence.
UNKNOWN_LICENCE_NAMES = (
    "the Acme License",
    "the Harbour Public License, version 3",
    "the Open Widget License, Version 2.0",
    "a Community Research 4.0 International License",
    "state law",
    "the supervision of a physician",
)
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache server restarted after the upgrade to version 2.0.",
    "His driving license was suspended under the new rules.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all rights of way stay open.",
    "The gnu is a large antelope.",
    "The prisoner was released under guard.",
    "Mozilla released version 3 of the browser for BSD.",
    "The commons were a place for creative work.",
    "You need permission to copy this file.",
    "Send a cc by Friday, with attribution.",
    "The domain is public and the source code is confidential.",
)


def build_notices() -> dict[str, list[str]]:
    """Return all known notice texts, keyed by licence family."""
    return {
        family: [
            *(
                template.format(name)
                for template in NOTICE_TEMPLATES
                for name in LICENCE_NAMES.get(family, ())
            ),
            *(
                f"SPDX-License-Identifier: {spdx_id}"
                for spdx_id in SPDX_IDENTIFIERS.get(family, ())
            ),
            *LICENCE_EXCERPTS.get(family, ()),
        ]
        for family in LICENCE_NAMES | LICENCE_EXCERPTS
    }


def build_negative_examples() -> list[str]:
    """Return sentences that share vocabulary with notices but name no known licence."""
    return [
        *(
            template.format(name)
            for template in NOTICE_TEMPLATES
            for name in UNKNOWN_LICENCE_NAMES
        ),
        *HARD_NEGATIVES,
    ]
