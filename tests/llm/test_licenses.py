import itertools
import random
from collections import Counter

import pytest

from clickmill.llm.license_texts import Template, standard_templates
from clickmill.llm.licenses import with_licenses
from tests.comparison import values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns


def dice(passage, template):
    passage_bigrams, template_bigrams = (
        Counter(itertools.pairwise(words)) for words in (passage, template)
    )
    return (
        2
        * (passage_bigrams & template_bigrams).total()
        / (passage_bigrams.total() + template_bigrams.total())
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_size_filter_has_no_false_negatives(documents, threshold):
    rng = random.Random(0)
    template = "a b a b c d a".split()
    texts = [
        template,
        *(rng.choices("aabbcdx", k=rng.randint(2, 30)) for _ in range(300)),
    ]
    docs = documents([" ".join(words) for words in texts])
    result = with_licenses(
        docs, templates=[Template("T", " ".join(template))], threshold=threshold
    )
    for words, row in zip(texts, result.collect()):
        ranges = itertools.combinations(range(len(words) + 1), 2)
        assert bool(row.matches) == (
            max(dice(words[start:end], template) for start, end in ranges) >= threshold
        )
        for match in row.matches:
            assert (
                match.dice
                == dice(row.text[match.start : match.end].split(), template)
                >= threshold
            )


def test_embedded_templates_are_distinguished_from_similar_licenses(documents):
    rng = random.Random(1)
    templates = standard_templates()
    texts = [
        f"{generate_text(rng, 30)}\n{template.text}\n{generate_text(rng, 30)}"
        for template in templates
    ]
    result = with_licenses(documents(texts)).collect()
    expected = [[(template.license, 1)] for template in templates]
    assert [[match[:2] for match in row.matches] for row in result] == expected


def test_tolerates_edits_comment_markers_and_typographic_variants(documents):
    license_text = (
        standard_templates()[0].text.replace("\n", "\n * ").replace('"', "”").swapcase()
    )
    edited_text = license_text.replace(
        "the authors or copyright holders", "example corp"
    )
    texts = [
        license_text,
        edited_text,
        license_text[:300],
        "Licenced under the MIT licence",
        "licensed under the law",
    ]
    result = with_licenses(documents(texts))
    assert values(result, "license", "doc_id") == ["MIT", "MIT", None, "MIT", None]
    exact_score, edited_score, *_ = values(result, "dice", "doc_id")
    assert 0.95 < edited_score < exact_score == 1


def test_finds_all_notices_in_long_text_with_correct_offsets(documents):
    notices = [
        "Licensed under CC BY-NC 4.0",
        "All rights reserved",
        "ALL RIGHTS RESERVED",
    ]
    text = f"{generate_text(random.Random(2), 200_000, 'east')} 😀 {'. '.join(notices)}"
    row = with_licenses(documents([text])).first()
    assert [text[match.start : match.end] for match in row.matches] == notices
    assert row.license == "CC-BY-NC-4.0"


def test_edge_case_rows_have_no_matches_and_other_columns_are_preserved(documents):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "all rights"),
        (None, "reserved"),
        (None, "reserved"),
    ]
    result = with_licenses(with_clashing_columns(documents(rows)).coalesce(1))
    assert (
        result.select("matches", "license", "dice", "row").collect()
        == [([], None, None, "extra")] * 11
    )
    assert with_licenses(documents([])).collect() == []
    for templates in [], [Template("one word", "reserved")]:
        assert (
            with_licenses(documents(["all reserved"]), templates=templates)
            .first()
            .matches
            == []
        )
