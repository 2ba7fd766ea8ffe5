"""Test license scanning against a brute-force shingle containment search."""

import random
from functools import cache

import pytest
import regex

from keyloom.bounded import create_small_df
from keyloom.llm import queries
from keyloom.llm.license_notices import NOTICES, create_notices_df
from keyloom.llm.licenses import NO_LICENSE, compute_band_count, scan_licenses
from tests import brute_force
from tests.comparison import rows
from tests.helpers import get_executed_plan
from tests.llm.helpers import create_corpus_df, generate_text, with_conflicting_columns

MIT = next(text for name, text in NOTICES if name == "MIT")

# Realistic license headers, keyed by the license a human reviewer would assign.
GNU_NOTICE_TEMPLATE = (
    "Copyright (C) 2020 Someone. All rights reserved. This program is free software; you can "
    "redistribute it and/or modify\n * it under the terms of the GNU {0}General Public License as "
    "published by the Free Software Foundation; either version {1} of the License, or (at your "
    "option) any later version. See the GNU {0}General Public License for more details."
)
BSD_NOTICE = (
    "Copyright (c) 2020 Someone. All rights reserved.\nRedistribution and use in source and binary "
    "forms, with or without modification, are permitted provided that the following conditions are "
    "met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
HEADERS = {
    "AGPL-3.0": GNU_NOTICE_TEMPLATE.format("Affero ", 3),
    "BSD-2-Clause": BSD_NOTICE,
    "BSD-3-Clause": (
        f"{BSD_NOTICE} 3. Neither the name of Someone nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior permission."
    ),
    "CC-BY-NC-ND-3.0": "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
    "CC-BY-SA-3.0": "Text is available under CC BY-SA 3.0.",
    "GPL-2.0": GNU_NOTICE_TEMPLATE.format("", 2),
    "GPL-3.0": GNU_NOTICE_TEMPLATE.format("", 3),
    "LGPL-2.0": "// SPDX-License-Identifier: LGPL-2.0-or-later",
    "LGPL-2.1": GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
    "LGPL-3.0": GNU_NOTICE_TEMPLATE.format("Lesser ", 3),
    NO_LICENSE: "(c) 2020 Someone. All rights reserved.",
}


@cache
def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(documents):
    """Match every template at every offset, assuming each notice occurs at most once per text."""
    results = {}
    for doc_id, text in documents:
        matches, doc_shingles = [], shingles(text)
        for name, notice in NOTICES:
            notice_shingles, size = set(shingles(notice)), len(shingles(notice))
            windows = []
            for offset in (
                i
                for i, shingle in enumerate(doc_shingles)
                if shingle in notice_shingles
            ):
                overlap = notice_shingles.intersection(
                    doc_shingles[offset : offset + 2 * size]
                )
                windows.append(
                    (
                        -len(overlap),
                        max(doc_shingles.index(s, offset) for s in overlap) - offset,
                        offset,
                    )
                )
            neg_overlap, extent, offset = min(windows, default=(0, 0, 0))
            if -neg_overlap / len(notice_shingles) >= 0.8:
                score = (
                    -2 * neg_overlap - len(notice_shingles) - max(extent + 1 - size, 0)
                )
                matches.append(
                    (
                        neg_overlap / len(notice_shingles),
                        offset,
                        offset + extent,
                        score,
                        name,
                    )
                )
        for neg_overlap, first, last, score, name in sorted(matches):
            overlapping_scores = (
                s for _, start, end, s, _ in matches if start <= last and first <= end
            )
            if score == max(overlapping_scores) and (
                name != NO_LICENSE or len(matches) == 1
            ):
                results.setdefault(
                    (doc_id, name), (round(-neg_overlap, 6), first, last + 3 - first)
                )
    return sorted(key + value for key, value in results.items())


def test_each_header_matches_only_its_own_license(spark):
    dual_license_text = f"{HEADERS['GPL-2.0']} {HEADERS['LGPL-3.0']}"
    texts = [*HEADERS.values(), dual_license_text]
    actual = rows(
        scan_licenses(
            create_corpus_df(spark, enumerate(texts)), create_notices_df(spark)
        )
    )
    dual_license_matches = [(len(HEADERS), "GPL-2.0"), (len(HEADERS), "LGPL-3.0")]
    assert [row[:2] for row in actual] == [*enumerate(HEADERS), *dual_license_matches]
    assert actual[4] == (4, "CC-BY-SA-3.0", 1, 4, 5)


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in brute_force.table(data_dir, "documents")
    ]
    result_df = queries.license_matches(spark, data_dir)
    assert rows(result_df) == brute_force_license_matches(documents) != []
    assert not regex.search("Python|Arrow|Pandas|RDD", get_executed_plan(result_df))


def test_rejects_templates_over_broadcast_limit(spark):
    with pytest.raises(ValueError, match="template_bytes"):
        scan_licenses(
            create_corpus_df(spark, [(1, MIT)]),
            create_notices_df(spark),
            template_bytes=20_000,
        )


def test_detects_notices_at_any_offset_and_after_small_edits(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(offset, offset)} {notice.upper()}"
        for offset in range(7)
        for _, notice in NOTICES
    ]
    for n_edits in range(12):
        words = MIT.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = "edited"
        texts.append(
            f"{generate_text(300, n_edits)}\n# {' '.join(words)} {generate_text(40, 1)}"
        )
    corpus_df = create_corpus_df(spark, enumerate(texts))
    actual = rows(scan_licenses(corpus_df, create_notices_df(spark)))
    assert actual == brute_force_license_matches(enumerate(texts))
    assert (
        any(containment < 1 for _, _, containment, _, _ in actual)
        and actual[-1][0] < len(texts) - 1
    )


def test_ignores_shingles_scattered_across_long_text(spark):
    words = MIT.split()
    fragments = (
        " ".join(words[start : start + 12]) for start in range(0, len(words), 10)
    )
    documents = [(1, f" {generate_text(400, 1)} ".join(fragments))]
    assert set(shingles(documents[0][1])) >= set(shingles(MIT))
    documents.append((2, " ".join([*words[:33], generate_text(150, 1), *words[33:]])))
    assert (
        rows(
            scan_licenses(create_corpus_df(spark, documents), create_notices_df(spark))
        )
        == []
    )


def test_handles_edge_case_documents_and_templates(spark):
    templates = [
        ("x", "a b c"),
        ("x", "a b c"),
        (None, "b c d"),
        ("short", "a b"),
        ("none", None),
    ]
    templates_df = create_small_df(spark, templates, "license string, text string")
    documents = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (4, "A b c"),
        (4, "A b c"),
        (None, "b c d"),
    ]
    corpus_df = with_conflicting_columns(
        create_corpus_df(spark, [*documents, (5, "a b c e " * 50_000)])
    )
    actual = rows(scan_licenses(corpus_df, templates_df).drop("first_word"))
    assert actual == [(None, None, 1, 3), (4, "x", 1, 3), (5, "x", 1, 3)]
    assert rows(scan_licenses(corpus_df, templates_df.limit(0))) == []
    assert rows(scan_licenses(corpus_df.limit(0), templates_df)) == []


@pytest.mark.parametrize("chance", [1 / 8, 0.5, 0.79])
def test_band_count_is_minimal_for_target_miss_probability(chance):
    n_bands = compute_band_count(chance, 1e-6)
    assert (1 - chance) ** n_bands <= 1e-6 < (1 - chance) ** (n_bands - 1)
