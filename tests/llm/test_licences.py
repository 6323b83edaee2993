import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_words, tuples, with_conflicting_columns
from wardhouse.llm.licence_templates import GRANTS, RIGHTS_RESERVED
from wardhouse.llm.licences import UNRECOGNISED, scan_licences
from wardhouse.sources.literals import create_local_dataframe

GRANT_BY_LICENCE = dict(GRANTS)
BODY = " ".join(generate_words(200, 0))


def make_files_df(spark, files):
    rows = [
        file if len(file) == 3 else (doc_id, *file) for doc_id, file in enumerate(files)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, path string, text string")


def wrap_in_block_comment(text):
    return "/*\n" + re.sub(r"(.{1,70})(?: |$)", r" * \1\n", text) + " */\n"


def test_files_inherit_from_nearest_licence_file(spark, either_join, assert_native):
    # The project and its copyright holder are fictional.
    expected_by_file = {
        (
            "app/LICENSE",
            f"Copyright (c) 2020 Somebody\n\n{GRANT_BY_LICENCE['MIT']}\n\n{BODY}",
        ): ("MIT", "licence file", 0),
        ("app/main.c", BODY): ("MIT", "inherited", 0),
        ("app/a/b/c/deep.c", BODY): ("MIT", "inherited", 0),
        (
            "app/vendor/COPYING.txt",
            f"All rights reserved.\n\n{GRANT_BY_LICENCE['BSD-3-Clause']}",
        ): ("BSD-3-Clause", "licence file", 3),
        ("/app//vendor/lib/x.c", BODY): ("BSD-3-Clause", "inherited", 3),
        (
            "app/vendor/own.c",
            f"{wrap_in_block_comment(GRANT_BY_LICENCE['GPL-2.0'])}\n{BODY}",
        ): ("GPL-2.0", "header", 5),
        ("app/late.md", f"{BODY}\nThe text is released under CC BY-NC 4.0"): (
            "CC-BY-NC-4.0",
            "header",
            6,
        ),
        ("app/tag.py", f"# SPDX-License-Identifier: Apache-2.0\n{BODY}"): (
            "Apache-2.0",
            "header",
            7,
        ),
        ("app/closed.c", f"All rights reserved.\n{BODY}"): (
            RIGHTS_RESERVED,
            "header",
            8,
        ),
        ("app/odd/licence.md", BODY): (UNRECOGNISED, "licence file", 9),
        ("app/odd/y.c", BODY): (UNRECOGNISED, "inherited", 9),
        (
            "application/z.c",
            "Renew the driving license under the bridge before you work on this.",
        ): (None, None, None),
        ("license.py", BODY): (None, None, None),
    }
    scanned_df = scan_licences(make_files_df(spark, expected_by_file))
    assert [
        row[1:]
        for row in tuples(scanned_df, "doc_id", "licence", "origin", "licence_doc_id")
    ] == list(expected_by_file.values())
    assert_native(scanned_df)


def test_similarities_match_brute_force(spark):
    vocabulary = generate_words(12, 1)
    texts = [
        " ".join(vocabulary[(n * n + k * k * n) % 12] for k in range(2 + n % 7))
        for n in range(120)
    ]
    templates = [
        ("one", " ".join(vocabulary[:5])),
        ("two", " ".join(vocabulary[4:10] + vocabulary[4:5])),
    ]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))

    def compute_tfidf(text):
        term_counts = Counter(text.split())
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(121 / (1 + doc_frequencies[word])))
            for word, n in term_counts.items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    def find_best_match(text):
        similarity, licence = max(
            (
                sum(
                    w * compute_tfidf(template)[word]
                    for word, w in compute_tfidf(text).items()
                ),
                name,
            )
            for name, template in templates
        )
        return (
            (licence, pytest.approx(similarity)) if similarity >= 0.45 else (None, None)
        )

    scanned_df = scan_licences(
        make_files_df(spark, [(f"{n}.txt", text) for n, text in enumerate(texts)]),
        templates,
        0.45,
    )
    actual = [row[1:] for row in tuples(scanned_df, "doc_id", "licence", "similarity")]
    assert actual == [find_best_match(text) for text in texts]
    assert len({licence for licence, _ in actual}) > 1


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    files = [
        (1, "LICENSE-MIT", notice),
        (2, "LICENSE-ISC", "Released under the ISC License."),
        (3, "a", None),
        (3, "a", None),
        (4, None, ""),
        (5, "b", "filler line\n" * 100_000 + notice),
        (None, None, notice),
    ]
    scanned_df = scan_licences(
        with_conflicting_columns(
            make_files_df(spark, files), "file", "match", "licence"
        )
    )
    assert tuples(scanned_df, "doc_id", "licence") == [
        (1, "MIT"),
        (2, "ISC"),
        (3, "ISC"),
        (3, "ISC"),
        (4, None),
        (5, "MIT"),
        (None, "MIT"),
    ]
    assert scan_licences(make_files_df(spark, [])).count() == 0
