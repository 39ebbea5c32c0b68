"""Test license matching and inheritance on a synthetic source tree."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from clicktill.llm.licenses import scan_licenses, standard_templates
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_sorted, create_df

FILES_SCHEMA = "doc_id bigint, path string, text string"
TEMPLATES = standard_templates()
MIT = TEMPLATES["MIT"][2]
APACHE = TEMPLATES["Apache-2.0"][1]


def run_license_scan(spark, files, *columns, **options):
    files_df = create_df(
        spark, FILES_SCHEMA, [(n, *file) for n, file in enumerate(files)]
    )
    return [
        row[1:]
        for row in collect_sorted(
            scan_licenses(files_df, **options), "doc_id", *columns
        )
    ]


def test_detects_every_template_in_file_headers(spark):
    code = "\n".join(generate_text(random.Random(line), 8) for line in range(80))
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    wrapped_texts = (textwrap.fill(" ".join(text.split())) for _, text in templates)
    comments = [textwrap.indent(text, "# ") for text in wrapped_texts]
    files = [
        ("a.py", f"# Copyright 2020 Nobody Ltd\n#\n{comment}\n{code}")
        for comment in comments
    ]
    assert run_license_scan(spark, files, "license") == [
        (name,) for name, _ in templates
    ]


def test_detects_notices_at_any_position_without_false_positives(spark):
    filler = generate_text(random.Random(11), 200_000)
    notice = "This work is licensed under the GNU General Public License, version 3."
    cases = {
        f"{filler}\n{notice}": "GPL-3.0",
        f"Copyright Nobody. All rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][1]}": "BSD-3-Clause",
        "w1 w2. Licensed under CC BY-NC 4.0. w3 w4": "CC-BY-NC-4.0",
        "She lost her driving license under the bridge, and all of the rights to it.": None,
        "The of and. To the. This is. Of the, in the, for the": None,
        "the.\n" * 10_000 + "Released under the MIT License.": "MIT",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    assert run_license_scan(spark, [("a", text) for text in cases], "license") == [
        (name,) for name in cases.values()
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": ["red red green blue"],
        "B": ["green yellow"],
        "C": ["blue black green"],
    }
    template_terms = [set(texts[0].split()) for texts in templates.values()]

    def compute_tf_idf(text):
        idf = {
            word: 1 + math.log(4 / (1 + sum(word in t for t in template_terms)))
            for word in text.split()
        }
        weights = {
            w: (1 + math.log(n)) * idf[w] for w, n in Counter(text.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    rng = random.Random(12)
    words = re.findall(r"\w+", "red green blue yellow black pink grey")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(200)]
    options = {"templates": templates, "min_similarity": 0.5}
    results = run_license_scan(
        spark, [("a", text) for text in texts], "similarity", "license", **options
    )
    for text, result in zip(texts, results):
        cosine, name = max(
            (
                sum(
                    v * compute_tf_idf(template).get(w, 0)
                    for w, v in compute_tf_idf(text).items()
                ),
                name,
            )
            for name, (template,) in templates.items()
        )
        assert result == (
            (pytest.approx(cosine), name) if cosine >= 0.5 else (None, None)
        )


def test_inherits_from_nearest_license_file(spark, scattered):
    tree = {
        ("r/LICENSE", MIT): ("MIT", "own", "r/LICENSE"),
        ("r/a.py", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("/r/./x//y/z.py", None): ("MIT", "inherited", "r/LICENSE"),
        ("r/x/license.py", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("r/lib/LICENSE-2.0.txt", APACHE): (
            "Apache-2.0",
            "own",
            "r/lib/LICENSE-2.0.txt",
        ),
        ("r/lib/COPYING", "Ask us."): ("NOASSERTION", "own", "r/lib/COPYING"),
        ("r/lib/deep/b.py", "x"): ("Apache-2.0", "inherited", "r/lib/LICENSE-2.0.txt"),
        ("r/library/b.py", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("r/lib/c.py", "// SPDX-License-Identifier: ISC\nx"): (
            "ISC",
            "own",
            "r/lib/c.py",
        ),
        ("r/odd/Licence.md", "Ask us."): ("NOASSERTION", "own", "r/odd/Licence.md"),
        ("r/odd/d.py", "x"): ("NOASSERTION", "inherited", "r/odd/Licence.md"),
        ("other/e.py", "x"): (None, "none", None),
    }
    assert run_license_scan(spark, tree, "license", "origin", "license_path") == list(
        tree.values()
    )


def test_handles_duplicate_rows_nulls_conflicting_columns_and_empty_input(spark):
    rows = [(1, "LICENSE", MIT)] * 2 + [(2, None, "x"), (3, "", "x"), (None, "a/b", "")]
    files_df = with_conflicting_columns(
        create_df(spark, FILES_SCHEMA, rows), "license", "directory", "own"
    )
    assert collect_sorted(scan_licenses(files_df), "doc_id", "license") == [
        (1, "MIT"),
        (1, "MIT"),
        (2, None),
        (3, "MIT"),
        (None, "MIT"),
    ]
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).collect() == []
