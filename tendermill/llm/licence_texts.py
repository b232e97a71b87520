"""Templates for common licence families, and synthetic training data generated from them."""

import random
from collections.abc import Iterator
from string import ascii_lowercase

# Non-family labels: a licence statement that matches no known family, and text that is not a licence statement.
UNKNOWN, NONE = "unknown", "none"

# Common names and aliases for each family.
LICENCE_NAMES = {
    "MIT": [
        "MIT License",
        "MIT Licence",
        "Expat License",
        "License-Identifier: MIT",
        "License: MIT",
    ],
    "Apache": [
        "Apache License",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD Licence",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-style license",
    ],
    "ISC": ["ISC License", "ISC Licence", "License-Identifier: ISC"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public Licence",
        "GNU GPL",
        "GPL-2",
        "GPL-3",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "Lesser General Public License",
        "Library General Public License",
        "LGPL",
        "LGPLv3",
    ],
    "AGPL": ["Affero General Public License", "AGPL", "AGPLv3"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "MPL-1.1"],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": [
        "CC0",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain Dedication",
    ],
}

# Characteristic sentences from each family's public licence text and standard notices.
LICENCE_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ],
}

# Templates for licence statements, and version suffixes for licence names.
STATEMENT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}; see the file COPYING for details.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This project is published under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]
VERSION_SUFFIXES = [
    "",
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International License",
    ", Version 2.0",
    ", version 3",
    " v2",
]

# Name templates for licences outside the known families.
UNKNOWN_NAME_TEMPLATES = [
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Software License",
    "Open {} License",
    "{} License",
]

# Hard negatives: synthetic sentences that use licence vocabulary without granting or reserving any rights.
NEGATIVE_EXAMPLES = [
    "The motorist had no license and no insurance.",
    "She renewed her fishing licence at the general store.",
    "A licensed electrician must do this work.",
    "The bar lost its license to sell alcohol to the general public.",
    "Researchers at MIT published a new version of the study.",
    "The Apache lived in the mountains, and the helicopter took their name.",
    "Restart the Apache server after you modify this file.",
    "Mozilla released version 2.0 of its browser software.",
    "The eclipse drew a large public to the commons.",
    "A gnu is a large antelope; the lesser kudu is smaller.",
    "Please cc me by mail and send a copy of the documentation.",
    "All seats are reserved for the human rights foundation.",
    "The prisoner was released under strict conditions.",
    "Food was distributed free of charge to any person in need.",
    "The attribution of this creative work is subject to doubt.",
    "The teacher granted permission to use the library.",
    "This program copies files from source to binary form, with or without a list.",
    "Register a domain for the public project; terms may apply.",
    "The materials can be found under the table, see the notice above for details.",
    "Version 3 of the code is available, and 4.0 is in the works.",
    "Smoking is strictly prohibited in any part of this international terminal.",
    "The publisher dedicated the publication to a friend.",
    "Copyright law is the subject of the following text.",
    "It runs on BSD and GNU systems with zero modification.",
    "You may not open this document except with a written purpose.",
    "The score was 2 0 after 1 hour, then 3 0 and 4 0.",
]

MIN_EXCERPT_WORDS = 8
VARIANTS_PER_LICENCE_TEXT = 24
VARIANTS_PER_SENTENCE = 12


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every licence name and licence text."""
    return [
        (family, text)
        for mapping in (LICENCE_NAMES, LICENCE_TEXTS)
        for family, texts in mapping.items()
        for text in texts
    ]


def generate_labelled_paragraphs(seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield synthetic (label, paragraph) training examples.

    These include statements with real or randomly generated licence names, and licence texts and negative examples
    augmented by random word replacement.
    """
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=8))

    def add_noise(text: str, max_rate: float) -> str:
        words = text.split()
        noise_indices = rng.sample(
            range(len(words)), rng.randint(0, int(max_rate * len(words)))
        )
        return " ".join(
            [
                generate_word(),
                *(
                    generate_word() if i in noise_indices else word
                    for i, word in enumerate(words)
                ),
            ]
        )

    def sample_excerpt(licence_text: str, family: str) -> str:
        """Sample consecutive words. A text containing the family's name is kept whole, as the name identifies it."""
        words = licence_text.split()
        if len(words) <= MIN_EXCERPT_WORDS or any(
            name in licence_text for name in LICENCE_NAMES.get(family, [])
        ):
            return licence_text
        length = rng.randint(MIN_EXCERPT_WORDS, len(words))
        return " ".join(words[rng.randint(0, len(words) - length) :][:length])

    for statement in STATEMENT_TEMPLATES:
        for family, names in LICENCE_NAMES.items():
            for name in names + rng.choices(
                names, k=max(map(len, LICENCE_NAMES.values())) - len(names)
            ):
                prefix = (
                    "GNU " if family in ("LGPL", "AGPL") and rng.random() < 0.5 else ""
                )
                yield family, add_noise(
                    statement.format(prefix + name + rng.choice(VERSION_SUFFIXES)),
                    max_rate=0,
                )
        for name_template in UNKNOWN_NAME_TEMPLATES * 3:
            yield UNKNOWN, statement.format(
                name_template.format(generate_word()) + rng.choice(VERSION_SUFFIXES)
            )
    for family, licence_texts in LICENCE_TEXTS.items():
        for licence_text in licence_texts * VARIANTS_PER_LICENCE_TEXT:
            yield family, rng.choice(["", "Copyright (c) "]) + add_noise(
                sample_excerpt(licence_text, family), max_rate=0.2
            )
            yield NONE, add_noise(rng.choice(licence_text.split()), max_rate=0)
    for sentence in NEGATIVE_EXAMPLES * VARIANTS_PER_SENTENCE:
        yield NONE, " ".join(
            add_noise(text, max_rate=0.4)
            for text in [sentence, *rng.sample(NEGATIVE_EXAMPLES, rng.randint(0, 1))]
        )
