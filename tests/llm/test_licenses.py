"""Tests that the license scan matches a brute-force comparison of all templates and documents."""

import re
from random import Random

import pytest

from leadweave.llm.jobs import scan_licenses
from leadweave.llm.license_templates import TEMPLATES, Template
from leadweave.llm.licenses import find_licenses, plan_bands
from tests.llm.support import documents, prose, sample_rows
from tests.support import assert_same_rows, get_executed_plan, rows_of, sample_dir


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(rows, templates) -> list[tuple]:
    shingles_by_template = [shingles(template.text) for template in templates]
    containments = (
        (
            doc_id,
            template_id,
            len(template_shingles & doc_shingles) / len(template_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for template_id, template_shingles in enumerate(shingles_by_template)
    )
    return [match for match in containments if match[2] >= 0.8]


def test_finds_edited_templates_of_any_length_at_any_offset(spark):
    rng = Random(1)
    lengths = [*range(3, 20), 25, 40, 90, 400]
    templates = [
        Template("made up", " ".join(f"t{n}w{k}" for k in range(n))) for n in lengths
    ]
    rows = []
    for doc_id in range(600):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 12)):
            words[rng.randrange(len(words))] = "changed"
        padding = [
            prose(doc_id + side, rng.choice([0, 1, 2, 3, 50])) for side in range(2)
        ]
        rows.append((doc_id, f"{padding[0]} {', '.join(words).upper()} {padding[1]}"))
    matches = find_licenses(documents(spark, rows), templates)
    expected = brute_force_matches(rows, templates)
    assert 200 < len(expected) < 500
    assert_same_rows(rows_of(matches, "doc_id", "template", "containment"), expected)


def test_each_builtin_template_matches_only_its_own_license(spark):
    rows = [
        (n, f"{prose(n, 30)}\n{template.text}") for n, template in enumerate(TEMPLATES)
    ]
    matches = rows_of(find_licenses(documents(spark, rows)), "doc_id", "license")
    assert matches == [(n, template.license) for n, template in enumerate(TEMPLATES)]


def test_job_matches_brute_force_without_python_udfs(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_rows("documents")]
    matches = scan_licenses(spark, sample_dir("sf0.01")).select(
        "doc_id", "template", "containment"
    )
    assert_same_rows(matches.collect(), brute_force_matches(rows, TEMPLATES))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(matches))


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "rights reserved"),
        (None, notice),
        *[(4, notice)] * 2,
    ]
    rows += [(4, "CC BY-SA 4.0"), (5, f"{prose(0, 200_000)} {notice}")]
    matches = rows_of(find_licenses(documents(spark, rows)), "doc_id", "license")
    assert matches == [(4, "CC-BY-SA-4.0"), (4, "MIT"), (5, "MIT"), (None, "MIT")]
    assert find_licenses(documents(spark, [])).collect() == []


def test_longer_templates_get_more_selective_bands():
    assert plan_bands([1, 18, 300], containment=0.8, miss_chance=0.001) == (
        13,
        [1, 1, 2],
    )
    assert plan_bands([1, 7, 300], containment=1, miss_chance=0.001) == (13, [1, 2, 4])
    with pytest.raises(ValueError, match="at least 3 words"):
        plan_bands([0], containment=0.8, miss_chance=0.001)
