"""Licence notice templates and the synthetic training paragraphs generated from them."""

import random

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.spans import literal_table

UNKNOWN = "unknown"

# The names that notices use for each licence family.
LICENCE_NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND 4.0"),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}
# Common phrasings for granting a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
# Characteristic sentences from the licence texts and headers themselves.
CLAUSES = {
    "apache": ("You may not use this file except in compliance with the License.",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright by the publisher. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}
# Synthetic sentences that share vocabulary with notices but neither grant nor reserve rights.
HARD_NEGATIVES = (
    "She renewed her driving license at the town hall.",
    "The bar is licensed to sell wine under the new rules.",
    "Researchers at MIT released a study of sleep.",
    "Er kam mit dem Zug und ging mit uns nach Hause.",
    "The Apache helicopter flew under the radar.",
    "The Apache server logs each request to this file.",
    "The general public may use the library free of charge.",
    "Version 2.0 of the program was released on Monday.",
    "All seats are reserved for members of the foundation.",
    "Human rights are subject to the terms of the treaty.",
    "The creative work of the Commons was published by the press.",
    "Please cc me on the reply by 4.30.",
    "Mozilla published version 3 of the documentation.",
    "The gnu is a lesser known antelope.",
    "The domain is available, and the public can copy the text.",
    "Permission to build was granted without conditions.",
    "Licensed under the Fisheries Act, the boat may use this harbour.",
    "The prisoner was released under the terms of the agreement.",
    "License: see the office for a fishing permit.",
    "Los derechos de todos los alumnos son iguales.",
    "Tous les enfants ont des droits.",
    "Alle haben die gleichen Rechte.",
)


def templates() -> list[tuple[str, str]]:
    """Return every notice template as a (family, text) pair."""
    grants = [
        (f, g.format(n))
        for f, names in LICENCE_NAMES.items()
        for n in names
        for g in GRANT_TEMPLATES
    ]
    return grants + [
        (family, clause) for family, texts in CLAUSES.items() for clause in texts
    ]


def generate_example_paragraphs(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate about 3,000 rows of `family` and `text`: notices in filler text, plus negatives."""
    rng = random.Random(seed)

    def sample_filler(max_sentences: int) -> list[str]:
        return rng.sample(HARD_NEGATIVES, rng.randint(0, max_sentences))

    def drop_words(text: str) -> str:
        words = text.split()
        return " ".join(word for word in words if len(words) < 12 or rng.random() > 0.1)

    clauses = [
        (family, clause) for family, texts in CLAUSES.items() for clause in texts
    ]
    notices = (
        templates() * 5
        + clauses * 25
        + [(UNKNOWN, text) for text in ("", *HARD_NEGATIVES)] * 45
    )
    rows = [
        (family, " ".join([*sample_filler(1), drop_words(text), *sample_filler(1)]))
        for family, text in notices
    ]
    return literal_table(spark, rows, "family string, text string")
