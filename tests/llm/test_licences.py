"""Tests for detecting licence notices anywhere in a file and inheriting from the nearest ancestor licence file.

All files and copyright holders are fictional.
"""

from math import hypot

import pytest

from gaugehouse.llm.licence_templates import PROPRIETARY, standard_templates
from gaugehouse.llm.licences import (
    MIN_SIMILARITY,
    UNRECOGNISED,
    TemplateIndex,
    scan_licences,
)
from gaugehouse.session import create_small_dataframe
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

MIT = "MIT License\n\nCopyright (c) 2020 Nobody"
APACHE = """# Copyright 2020 Nobody. All Rights Reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
GNU = """/* This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as published by the Free
 * Software Foundation; either version {} of the License, or (at your option) any later version. */"""
BSD = """Copyright (c) 2020, Nobody. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of Nobody nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission."""


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(standard_templates())


def create_files_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, path string, text string")
    )


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (MIT, "MIT"),
        (APACHE, "Apache-2.0"),
        (GNU.format("General Public License", 2), "GPL-2.0"),
        (GNU.format("General Public License", 3), "GPL-3.0"),
        (GNU.format("Lesser General Public License", 2.1), "LGPL-2.1"),
        (GNU.format("Affero General Public License", 3), "AGPL-3.0"),
        (BSD, "BSD-2-Clause"),
        (BSD + BSD_THIRD_CLAUSE, "BSD-3-Clause"),
        ("// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            f"{generate_text(1, 50_000)}\nLICENCED!! under CC BY-NC-SA 4.0",
            "CC-BY-NC-SA-4.0",
        ),
        (f"All rights reserved. {generate_text(1)}", PROPRIETARY),
        (
            "She lost her driving license under the bridge, and asked permission to look for it.",
            None,
        ),
        ("The MIT campus is open to the general public.", None),
    ],
    ids=lambda value: str(value)[:20],
)
def test_detects_licence_notices(index, text, licence):
    assert (index.best_match(text, MIN_SIMILARITY) or [None])[0] == licence


def test_templates_match_their_licence_with_lexicographic_tie_break(index):
    licence_by_template = {
        text: licence for licence, text in sorted(standard_templates(), reverse=True)
    }
    assert {
        text: index.best_match(text, MIN_SIMILARITY)[0] for text in licence_by_template
    } == licence_by_template


def test_match_score_is_cosine_similarity():
    index = TemplateIndex(
        [("Own", "use it under our own licence"), ("Other", "another licence")]
    )
    template_vector = index.vector("use it under our own licence")
    text_vector = index.vector("do use it under our licence")
    dot_product = sum(
        weight * text_vector.get(term, 0) for term, weight in template_vector.items()
    )
    cosine = (
        dot_product / hypot(*template_vector.values()) / hypot(*text_vector.values())
    )
    assert index.best_match("do use it under our licence", 0.1) == (
        "Own",
        pytest.approx(cosine),
    )


@pytest.mark.usefixtures("as_if_large")
def test_files_inherit_from_nearest_licence_file(spark):
    cases_by_path = {
        "app/LICENSE": (MIT, "MIT", None),
        "app/COPYING.txt": ("Do as you please.", UNRECOGNISED, None),
        "app/license.py": ("", "MIT", "app/LICENSE"),
        "/app/./src//deep/down/a.py": (None, "MIT", "app/LICENSE"),
        "app/src/own.py": (APACHE, "Apache-2.0", None),
        "app/vendor/LICENCE-BSD": (BSD, "BSD-2-Clause", None),
        "app/vendor/lib/b.c": (
            generate_text(1),
            "BSD-2-Clause",
            "app/vendor/LICENCE-BSD",
        ),
        "app/closed/LICENSE.md": ("Ask us first.", UNRECOGNISED, None),
        "app/closed/c.py": ("", UNRECOGNISED, "app/closed/LICENSE.md"),
        "app2/d.py": ("", None, None),
        "": ("", None, None),
        None: (MIT, "MIT", None),
    }
    result_df = scan_licences(
        create_files_df(
            spark, [(0, path, text) for path, (text, _, _) in cases_by_path.items()]
        )
    )
    expected = [(path, *outcome) for path, (_, *outcome) in cases_by_path.items()]
    assert to_sorted_tuples(
        result_df.select("path", "licence", "inherited_from")
    ) == to_sorted_tuples(expected)


def test_scan_applies_root_licence_to_edge_cases_and_handles_empty_input(spark):
    rows = [
        (0, "LICENSE", MIT),
        (0, "LICENSE", MIT),
        *((doc_id, "a/b", text) for doc_id, text in make_edge_case_documents()),
    ]
    result_df = scan_licences(create_files_df(spark, rows)).select("doc_id", "licence")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (row[0], "MIT") for row in rows
    )
    assert scan_licences(create_files_df(spark, [])).isEmpty()
