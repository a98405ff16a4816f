"""Licence detection tests. All repositories, files and copyright holders are fictional."""

import posixpath
import random
import textwrap
from pathlib import Path

import numpy as np
import pytest

from slopewise.llm import jobs
from slopewise.llm.license_texts import (
    RIGHTS_RESERVED,
    TEMPLATES,
    TITLES,
    LICENSE_TEXTS,
)
from slopewise.llm.licenses import scan_licenses
from slopewise.llm.notices import MIN_SIMILARITY, TemplateIndex
from tests.llm.support import frame, random_text, sorted_rows, with_conflicting_columns

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
INDEX = TemplateIndex(TEMPLATES)


def make_license_header(license_text):
    lines = [
        "Copyright (c) 2020 Example Authors. All rights reserved.",
        "",
        *license_text.splitlines(),
    ]
    return "\n".join(f"# {line}" for line in lines) + "\n\nimport os\n"


@pytest.mark.parametrize("key", LICENSE_TEXTS)
def test_recognises_license_text_in_comment_header(key):
    assert INDEX.recognise(make_license_header(LICENSE_TEXTS[key]))[0] == key


@pytest.mark.parametrize(
    ("text", "key"),
    [
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("Some prose. It is released under the MIT licence. More prose.", "MIT"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Available under the GNU General Public License version 2.", "GPL-2.0"),
        ("(c) Example. All Rights Reserved.", RIGHTS_RESERVED),
        ("The pilot lost the license to fly, and the software crashed.", None),
        ("license", None),
        ("Mit. At the MIT.\nv2.0", None),
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("GPL v3", "GPL-3.0"),
        ("License: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
            "CC-BY-NC-ND-3.0",
        ),
        ("/* SPDX-License-Identifier: LGPL-2.0-only */", "LGPL-2.0"),
        ("<!-- SPDX-License-Identifier: CC-BY-NC-ND-4.0 -->", "CC-BY-NC-ND-4.0"),
        ("# SPDX-License-Identifier: GPL-3.0-only AND MIT", "GPL-3.0 AND MIT"),
        (
            "# SPDX-License-Identifier: (EPL-2.0 OR Invented-1.0)",
            "(EPL-2.0 OR NOASSERTION)",
        ),
        (
            "Released under the MIT License.\n\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0 AND MIT",
        ),
        ("Licensed under the GNU General Public License, version 4.", "NOASSERTION"),
        (
            "All rights reserved. Distributed under the Invented Source Licence.",
            "NOASSERTION",
        ),
        (
            LICENSE_TEXTS["BSD-3-Clause"].replace(
                "3. ", "3. All advertising must name the authors.\n4. "
            ),
            "NOASSERTION",
        ),
    ],
)
def test_short_notices(text, key):
    assert (INDEX.recognise(text) or [None])[0] == key


@pytest.mark.parametrize(
    ("text", "key"),
    [
        ("Licensed under\nCC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Available under the GNU General Public License,\nversion 3.", "GPL-3.0"),
        ("Available under the GNU General Public License,\nversion 2.", "GPL-2.0"),
        ("Released under the MIT\nlicense.", "MIT"),
        (
            f"{random_text(1, 40)}\nLicensed under\nCC\nBY-SA 4.0. Then {random_text(2, 40)}",
            "CC-BY-SA-4.0",
        ),
        (f"# Licensed under\r\n# CC BY-NC 4.0\r\n{random_text(3, 40)}", "CC-BY-NC-4.0"),
    ],
)
def test_wrapped_notices_include_lines_without_legal_keywords(text, key):
    assert (INDEX.recognise(text) or [None])[0] == key


@pytest.mark.parametrize("width", [20, 40, 72])
def test_every_template_is_recognised_when_wrapped(width):
    matches = [
        INDEX.recognise(textwrap.fill(text, width, break_long_words=False))
        for _, text in TEMPLATES
    ]
    assert [(match or [None])[0] for match in matches] == [key for key, _ in TEMPLATES]


def test_adjacent_line_does_not_lower_notice_similarity():
    notice = "Licensed under CC BY-NC 4.0."
    assert INDEX.recognise(f"{notice}\nThanks") == INDEX.recognise(notice)


def test_license_files_are_scored_on_full_text(spark):
    files_df = frame(spark, [(1, "r", "LICENSE", random_text(1, 50))], FILES_SCHEMA)
    result = scan_licenses(
        files_df, templates=[*TEMPLATES, ("Own", random_text(1, 50))]
    ).first()
    assert (result.license, result.similarity) == ("Own", pytest.approx(1))


def test_inverted_index_matches_brute_force_cosine_similarity():
    passage = LICENSE_TEXTS["MIT"].replace("Software", "Work")[:700]
    vector = INDEX.vector(passage)
    similarities = [
        sum(weight * vector.get(term, 0) for term, weight in INDEX.vector(text).items())
        for _, text in TEMPLATES
    ]
    assert INDEX.nearest(passage)[:2] == ("MIT", pytest.approx(max(similarities)))


def test_license_inheritance_and_edge_cases(spark):
    cases = [
        ("r", "LICENSE", LICENSE_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        ("r", "main.py", "", "MIT", "inherited", "LICENSE"),
        ("r", "src/deep/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "r",
            "src/own.py",
            make_license_header(LICENSE_TEXTS["MPL-2.0"]),
            "MPL-2.0",
            "notice",
            "src/own.py",
        ),
        (
            "r",
            "lib/COPYING.txt",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "r",
            "lib/LICENSE.md",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib/LICENSE.md",
        ),
        ("r", "./lib//a/b/c.c", "int c;", "ISC", "inherited", "lib/COPYING.txt"),
        ("r", "library/c.c", "int c;", "MIT", "inherited", "LICENSE"),
        ("r", "library/c.c", "int c;", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "own/Licence",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "own/Licence",
        ),
        ("r", "own/x", "x", "NOASSERTION", "inherited", "own/Licence"),
        (
            "r",
            "long.txt",
            f"{random_text(1, 200_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
            "long.txt",
        ),
        ("r", "bare.txt", "CC BY-NC 4.0", "CC-BY-NC-4.0", "notice", "bare.txt"),
        (
            "r",
            "unknown.c",
            "// SPDX-License-Identifier: Invented-1.0",
            "NOASSERTION",
            "notice",
            "unknown.c",
        ),
        ("r", None, "no path", None, None, None),
        ("other", "main.py", "no licence here", None, None, None),
        (None, "main.py", "no repository", None, None, None),
    ]
    files_df = with_conflicting_columns(
        frame(spark, [(None, *case[:3]) for case in cases], FILES_SCHEMA),
        "folder",
        "license",
        "own",
    )
    result_df = scan_licenses(files_df).select(
        "repository", "path", "license", "origin", "license_path"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (*case[:2], *case[3:]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [], FILES_SCHEMA)).collect() == []


@pytest.mark.parametrize("whole", [True, False])
@pytest.mark.parametrize(
    "key", [key for key, _ in TITLES if not key.startswith(("AGPL", "EPL"))]
)
def test_full_text_matches_own_license_not_referenced_licenses(key, whole):
    files = [
        file
        for name in (key, key.removesuffix(".0"))
        for file in Path("/usr/share/common-licenses").glob(name)
    ]
    if not files:
        pytest.skip("This system does not ship the text.")
    assert INDEX.recognise(files[0].read_text(), whole)[0] == key


def test_unknown_license_does_not_match_referenced_license():
    assert (
        INDEX.recognise(
            f"Invented terms.\n\n{random_text(1, 300)}\n\nGNU General Public License, version 2",
            True,
        )
        is None
    )


def test_keyword_prefilter_does_not_drop_matches(monkeypatch):
    rng = random.Random(1)
    sampled_templates = rng.choices([*TEMPLATES, *[*LICENSE_TEXTS.items()] * 10], k=400)
    sampled_words = (
        [word for word in text.split() if rng.random() < 0.8]
        for _, text in sampled_templates
    )
    texts = [f"{random_text(1, 9)}.\n{' '.join(words)}" for words in sampled_words]
    matches = [INDEX.recognise(text) for text in texts]
    monkeypatch.setattr(INDEX, "_has_signal", lambda text: True)
    assert (
        matches == [INDEX.recognise(text) for text in texts]
        and 50 < matches.count(None) < 350
    )


def test_job_matches_dense_cosine_and_parent_directory_lookup(spark, tmp_path):
    vectors = [INDEX.vector(text) for _, text in TEMPLATES]
    terms = sorted(set().union(*vectors))
    matrix = np.array([[vector.get(term, 0) for term in terms] for vector in vectors])

    def match_by_dense_cosine(text):
        vector = INDEX.vector(text)
        similarities = matrix @ [vector.get(term, 0) for term in terms]
        return (
            TEMPLATES[similarities.argmax()][0]
            if similarities.max() >= MIN_SIMILARITY
            else None
        )

    def resolve_license(repository, path):
        if (
            detected_license := match_by_dense_cosine(files[repository, path])
        ) or path.endswith("LICENSE"):
            return detected_license or "NOASSERTION", path
        ancestor_license_paths = (
            posixpath.normpath(f"{directory}/LICENSE")
            for directory in Path(path).parents
        )
        return next(
            (
                resolve_license(repository, file)
                for file in ancestor_license_paths
                if (repository, file) in files
            ),
            (None, None),
        )

    rng, files = random.Random(2), {}
    for i in range(200):
        path_parts = [
            *rng.choices("abc", k=rng.randrange(5)),
            rng.choice(["LICENSE", *[f"{i}.txt"] * 4]),
        ]
        files[rng.choice("rst"), "/".join(path_parts)] = rng.choice(
            [rng.choice(TEMPLATES)[1], random_text(i, 30)]
        )
    frame(
        spark, [(1, *key, text) for key, text in files.items()], FILES_SCHEMA
    ).write.parquet(f"{tmp_path}/files.parquet")
    result_df = jobs.file_licenses(spark, str(tmp_path)).select(
        "repository", "path", "license", "license_path"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (*key, *resolve_license(*key)) for key in files
    )
