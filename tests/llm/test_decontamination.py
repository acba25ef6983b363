"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lanetally.llm import decontamination
from lanetally.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
BENCHMARK_ITEMS = [
    words(n, length, "bb") for n, length in enumerate((13, 40, 25, 9, 4))
]


def make_benchmark_rows() -> list[dict]:
    rows = [
        {"item_id": n, "text": " ".join(item)} for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    return rows + rows[:2] + [{"item_id": 8, "text": None}, {"item_id": 9, "text": ""}]


def find_leaked_positions(text: str, item: list[str]) -> set[int]:
    tokens = re.findall(r"\w+", text.lower())
    window = min(13, len(item))
    return {
        a + n
        for a in range(len(tokens) - window + 1)
        for b in range(len(item) - window + 1)
        if window >= 7
        and sum(tokens[a + n] != item[b + n] for n in range(window))
        <= (2 if window == 13 else 1)
        for n in range(window)
    }


def reference_contamination(row: dict, items: list[list[str]]) -> tuple:
    leaks = {
        n: positions
        for n, item in enumerate(items)
        if (positions := find_leaked_positions(row["text"], item))
    }
    contaminated = bool(leaks) or re.findall(r"\w+", row["text"].lower()) in items
    return (
        row["doc_id"],
        contaminated,
        len(set().union(*leaks.values())),
        min(leaks, default=None),
    )


def replace_words(item: list[str], positions) -> str:
    return " ".join("other" if n in positions else word for n, word in enumerate(item))


def test_matches_only_windows_within_two_substitutions(table, many_partitions):
    rng = random.Random(0)
    passages = [
        replace_words(BENCHMARK_ITEMS[0], positions)
        for k in (2, 3)
        for positions in combinations(range(13), k)
    ]
    for _ in range(150):
        item = rng.choice(BENCHMARK_ITEMS)[rng.randrange(3) :][: rng.randrange(8, 40)]
        passages.append(
            replace_words(item, rng.choices(range(40), k=rng.randrange(12)))
        )
    texts = [
        f"{generate_text(n, n % 4)} {text}, {generate_text(-n, n % 3)}"
        for n, text in enumerate(passages)
    ]
    rows = [document(n, text.title()) for n, text in enumerate(texts)]
    rows += [
        document(None, " ".join(BENCHMARK_ITEMS[1])),
        rows[0],
        document(0, "clean under the same id"),
    ]

    documents = table(rows + EDGE_CASE_DOCUMENTS)
    benchmark = table(make_benchmark_rows(), BENCHMARK_SCHEMA)
    expected = Counter(reference_contamination(row, BENCHMARK_ITEMS) for row in rows)
    expected.update((row["doc_id"], False, 0, None) for row in EDGE_CASE_DOCUMENTS)
    for items_per_seed in (16, 0):
        result = flag_contaminated(documents, benchmark, items_per_seed=items_per_seed)
        assert Counter(row[:4] for row in result.collect()) == expected

    pairs = ((row, n) for row in rows for n in range(len(BENCHMARK_ITEMS)))
    leaks = {
        (row["doc_id"], n)
        for row, n in pairs
        if find_leaked_positions(row["text"], BENCHMARK_ITEMS[n])
    }
    assert {
        row[:2] for row in find_benchmark_overlaps(documents, benchmark).collect()
    } == leaks


def test_shared_instruction_does_not_cause_all_pairs_comparison(table, monkeypatch):
    instruction = words("instruction", 16, "bb")
    items = [[*instruction, f"q{n}", *words(n, 15, "bb")] for n in range(120)]
    texts = [
        [*words(n, n % 3), *instruction[n % 9 :], *words(-n, 5)] for n in range(100)
    ]
    texts += [items[n][n % 12 : 19 + n % 5] for n in range(60, 100)]
    rows = [document(n, " ".join(text)) for n, text in enumerate(texts)]
    candidate_counts = []
    original_matching_windows = decontamination._matching_windows

    def spy_matching_windows(hits, family):
        candidate_counts.append(hits.count())
        return original_matching_windows(hits, family)

    monkeypatch.setattr(decontamination, "_matching_windows", spy_matching_windows)
    benchmark = [{"item_id": n, "text": " ".join(item)} for n, item in enumerate(items)]
    result = flag_contaminated(
        table(rows), table(benchmark, BENCHMARK_SCHEMA)
    ).collect()
    assert sorted(row[:4] for row in result) == [
        reference_contamination(row, items) for row in rows
    ]
    assert sum(candidate_counts) < 10 * len(rows)


def test_phrases_are_matched_exactly_and_reported_separately(table):
    phrases = ["Who painted the chapel's ceiling?", "Yes", "red green blue", "YES!"]
    cases = {
        "Quiz: who painted the chapel's ceiling, and when?": (True, 0),
        "Who painted the chapel's floor?": (False, None),
        "Well, yes: red, green, blue.": (False, 1),
        "Red green blue": (True, 2),
        "red green": (False, None),
    }
    documents = table(
        [document(n, text) for n, text in enumerate(cases)] + EDGE_CASE_DOCUMENTS[:3]
    )
    benchmark = table(
        [{"item_id": n, "text": t} for n, t in enumerate(phrases)], BENCHMARK_SCHEMA
    )
    result = sorted(flag_contaminated(documents, benchmark).collect())
    assert [(row.contaminated, row.phrase_id) for row in result[:5]] == list(
        cases.values()
    )
    clean_ids = sorted(
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    )
    assert clean_ids == [1, 2, 4, 9001, 9002, 9003]


def test_locates_overlap_at_end_of_long_text(table):
    rows = [
        document(1, f"{LONG_TEXT} {replace_words(BENCHMARK_ITEMS[1], range(6, 40, 7))}")
    ]
    rows.append(document(2, f"So: {' '.join(BENCHMARK_ITEMS[3])}!"))
    result = find_benchmark_overlaps(
        table(rows), table(make_benchmark_rows(), BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, result.collect())) == [(1, 1, 320_000, 40), (2, 3, 1, 9)]
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())


def test_short_items_match_with_at_most_one_substitution(table):
    items = {length: words(f"short {length}", length, "bb") for length in range(7, 13)}
    rows, expected = [], []
    for length, item in items.items():
        for positions in (
            positions for k in range(3) for positions in combinations(range(length), k)
        ):
            n = len(rows)
            text = f"{generate_text(n, n % 9)} {replace_words(item, positions)} {generate_text(n, n % 2)}"
            rows.append(document(n, text))
            expected += [(n, length, n % 9, length)] * (len(positions) < 2)
    documents = table(rows)
    benchmark = table(
        [{"item_id": n, "text": " ".join(i)} for n, i in items.items()],
        BENCHMARK_SCHEMA,
    )

    assert (
        sorted(map(tuple, find_benchmark_overlaps(documents, benchmark).collect()))
        == expected
    )
    clean_ids = {
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    }
    assert clean_ids == set(range(len(rows))) - {row[0] for row in expected}


def test_scripts_without_spaces_are_compared_by_character(table):
    # Synthetic text: consecutive Han, kana and rare Han characters, and Thai with a vowel mark.
    scripts = [(0x4E00, ""), (0x3042, ""), (0x20000, ""), (0x0E01, "\u0e34")]
    items = [[chr(start + n) + mark for n in range(21)] for start, mark in scripts]
    rows, benchmark_rows = [], []
    for n, (filler, *item) in enumerate(items):
        benchmark_rows.append({"item_id": n, "text": "".join(item)})
        rows.append(
            document(
                n, "".join(["Größe", filler, *item[:9], filler, *item[10:], filler])
            )
        )
        rows.append(document(10 + n, "".join([*item[:10], *[filler] * 10])))
    result = find_benchmark_overlaps(
        table(rows), table(benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, result.collect())) == [(n, n, 2, 20) for n in range(4)]


def test_finds_matches_with_disjoint_seed_masks(table):
    family = SeedFamily(masks=("1111110000000", "0000001111111"), substitutions=1)
    assert SeedFamily().core == [0, 1, 5] and family.core == []
    rows = [document(n, replace_words(BENCHMARK_ITEMS[0], [n])) for n in range(13)]
    rows.append(document(13, replace_words(BENCHMARK_ITEMS[0], [0, 1])))
    result = flag_contaminated(
        table(rows), table(make_benchmark_rows(), BENCHMARK_SCHEMA), family
    )
    assert sorted(row.doc_id for row in result.collect() if row.contaminated) == list(
        range(13)
    )


def test_handles_empty_documents_or_benchmark(table):
    result = flag_contaminated(
        table([document(1, generate_text(1))]), table([], BENCHMARK_SCHEMA)
    )
    assert [tuple(row) for row in result.collect()] == [(1, False, 0, None, None)]
    assert (
        flag_contaminated(
            table([]), table(make_benchmark_rows(), BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="No mask fits"):
        SeedFamily(masks=("1111111",))
