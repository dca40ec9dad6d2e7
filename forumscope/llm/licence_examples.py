"""Default licence families, and the templates and labelled training examples built from them."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.llm.examples import literal_table

UNKNOWN = "unknown"

# Licence names as they appear in notices, by family.
NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0 license"],
    "MIT": ["MIT License", "Expat License"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "ISC": ["ISC License"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-3.0",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "public-domain": ["CC0 1.0", "Public Domain Dedication", "Unlicense"],
    "proprietary": ["proprietary license"],
}

# Well-known excerpts from the licence texts, and their SPDX tags.
PASSAGES = {
    "Apache": [
        "You may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL": ["SPDX-License-Identifier: GPL-2.0-or-later"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Format strings that add typical surrounding text to licence names and passages.
NAME_FORMATS = [
    "{}",
    "License: {}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Text is available under the {}; additional terms may apply.",
    "This program is free software: you can redistribute it under the terms of the {}.",
    "Copyright 2019 The Authors. Use of this source code is governed by the {}.",
]
PASSAGE_FORMATS = [
    "{}",
    "Copyright (c) 2021 Example Ltd. {}",
    "Copyright 2019 The Authors. {}",
    "{} See the file LICENSE for details.",
    "Notice: {}",
]

# Negative examples: unsupported licences, and synthetic prose that only uses licence vocabulary.
OTHER_NAMES = [
    "Eclipse Public License",
    "Artistic License 2.0",
    "Open Font License, Version 1.1",
    "Open Government License 3.0",
    "license",
    "same terms as version 4.0",
]
OTHER_PASSAGES = [
    "She renewed her driving license at the public office.",
    "The Apache web server was upgraded to version 2.0 last week.",
    "He studied at MIT and later taught software design.",
    "Er kam mit dem Zug und ging mit uns nach Hause.",
    "The general public was not allowed in the reserved seats.",
    "All human rights apply to any person, free of charge.",
    "Mozilla released a new version of its browser for BSD and GNU systems.",
    "The House of Commons praised the creative work of the authors.",
    "Please cc me on the reply by Monday, and send a copy of the documentation files.",
    "Permission was granted to use the hall for any purpose.",
    "The domain name is public, but the source code is not.",
    "Redistribution of wealth takes many forms under these conditions.",
]


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the ``(family, text)`` templates used to confirm predictions."""
    family_texts = (*NAMES.items(), *PASSAGES.items())
    rows = [(family, text) for family, texts in family_texts for text in texts]
    return literal_table(spark, rows, "family string, text string")


def default_examples(spark: SparkSession) -> DataFrame:
    """Return ``(family, text)`` examples with every name and passage in each of its formats."""
    groups = (
        (NAMES | {UNKNOWN: OTHER_NAMES}, NAME_FORMATS),
        (PASSAGES | {UNKNOWN: OTHER_PASSAGES}, PASSAGE_FORMATS),
    )
    rows = [
        (family, fmt.format(text))
        for texts_by_family, formats in groups
        for family, texts in texts_by_family.items()
        for text in texts
        for fmt in formats
    ]
    return literal_table(spark, rows, "family string, text string")
