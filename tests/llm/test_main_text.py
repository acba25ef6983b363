"""Tests for main text extraction, using synthetic pages with known article text."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from lanetally.llm.main_text import extract_main_text
from lanetally.llm.page_blocks import ARTICLE, DOUBTFUL, FURNITURE, extract_page_blocks
from lanetally.llm.suffixes import count_pages_sharing_ngrams, build_suffix_array
from tests.llm.corpus import LONG_TEXT, generate_text

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})


@pytest.mark.parametrize("length", [1, 2, 3, 6, 500])
def test_shared_ngram_counts_match_brute_force(length):
    rng = np.random.default_rng(length)
    tokens = rng.integers(3, size=400)
    pages = np.sort(rng.integers(25, size=400))
    ngrams = [tuple(tokens[n : n + length]) for n in range(400)]
    assert build_suffix_array(tokens, length)[0].tolist() == sorted(
        range(400), key=ngrams.__getitem__
    )

    starts = [n for n in range(401 - length) if pages[n] == pages[n + length - 1]]
    page_counts = {
        n: len({pages[m] for m in starts if ngrams[m] == ngrams[n]}) for n in starts
    }
    expected = [
        max(page_counts.get(n - offset, 0) for offset in range(length))
        for n in range(400)
    ]
    assert count_pages_sharing_ngrams(tokens, pages, length).tolist() == expected


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<P>a&amp;lt;\n <b>b</b>c&nbsp;&#233;<br>d<p>1 < 2",
            ["a&lt; bc é d", "1 < 2"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><!-- <p>c --><p x=">">a<style>b',
            ["a"],
        ),
        ("<header>h</header><nav>n</nav>a<aside>s</aside>b<footer>f", ["a", "b"]),
        (
            "<p>x</p><article><header><h1>t</h1></header><p><b>a<p>b</article>y",
            ["t", "a", "b"],
        ),
        (
            '<article>a<div class="ad-slot">x</div>b<article>c</article></article>',
            ["a", "b", "c"],
        ),
        (
            '<article><section id=related-work>a</section><p class="x market-share">b',
            ["a", "b"],
        ),
        (
            "<article>a<p class=share-buttons>x<article class=comment-2>y</article>",
            ["a"],
        ),
        (
            "<article>The <b class=notice>notice</b> is<i class=ad>x</i> up.",
            ["The notice is up."],
        ),
        ("<article><h2><a href=#m>Method</a></h2>a</article>", ["Method", "a"]),
        ("<p>a<p><span class=cookie-notice>We use cookies.</span>", ["a"]),
        (
            "<main><p>a <button>x</button>b</p><div id=userComments>c</div></main>z",
            ["a b"],
        ),
        (
            "<ul><li><a href=/>x</a><li><a href=/>y</a></ul><p>see <a href=/>z</a>",
            ["see z"],
        ),
        (
            '<form><div class="has-sidebar"><h1>t</h1>body</div></form><form>x</form>',
            ["t", "body"],
        ),
        (
            '<p hidden>x<p style="display: none">y<p>a<table><tr><td>b<td>c',
            ["a", "b", "c"],
        ),
        ("<div><h1>t</h1><p>the story</p></div><div>reply</div>", ["t", "the story"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(16),
)
def test_classifies_boilerplate_from_markup(html, lines):
    assert [
        block.text for block in extract_page_blocks(html) if block.role != FURNITURE
    ] == lines


def test_parses_malformed_html():
    rng = random.Random(0)
    tags = "p li td tr a b svg nav h1 form main article script".split()
    parts = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        *'<>&x "',
        "<!--",
        "<b =",
    ]
    for _ in range(3000):
        blocks = extract_page_blocks("".join(rng.choices(parts, k=25)))
        assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)


def test_detects_templates_by_repetition_without_markup_hints(table, many_partitions):
    rows, expected = [], []

    def add_page(url: str | None, html: str | None, text: str) -> None:
        rows.append({"page_id": len(rows), "url": url, "html": html})
        expected.append((len(expected), url, text))

    def make_article(seed, *extra_lines: str) -> tuple[str, str]:
        lines = [
            generate_text(seed, 40),
            *extra_lines,
            generate_text(-seed - 1 / 2, 30),
        ]
        return "".join(f"<p>{line}</p>" for line in lines), "\n".join(lines)

    for host, n_pages in (("large", 300), ("small", 3)):
        header, notice, footer = (
            generate_text(f"{host}{part}", 9, "bb") for part in range(3)
        )
        for n in range(n_pages):
            # A quotation shared by a fifth of the articles is content, not template text.
            html, text = make_article(
                n, *[generate_text("quotation", 20)] * (n % 5 == 0)
            )
            html = f"<div>{header} {n}</div>{html[:-4]} {notice}</p><div>{footer}</div>"
            add_page(
                f"https://{host.upper() if n % 2 else host}.example:80/{n}", html, text
            )
    for n in range(8):
        add_page(f"http://copies.example/{n}", *make_article(1))
    for n in range(2):
        add_page(f"http://revisions.example/{n}", *make_article(2, f"Revision {n}."))
    for url in (None, None, "no host", "//alone.example"):
        add_page(url, *make_article(3))
    add_page("http://long.example/", LONG_TEXT.replace("\n", "<p>"), LONG_TEXT)
    add_page("https://large.example/null", None, "")
    add_page("https://empty.example/", "", "")

    actual = extract_main_text(
        table(rows + rows[:2], PAGE_SCHEMA), pages_per_array=100
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected + expected[:2])


@pytest.mark.parametrize("pages_per_array", [3, 64, 1000])
def test_template_threshold_counts_all_distinct_pages_of_a_host(table, pages_per_array):
    # The template threshold is 75 of 200 distinct pages: the notice is on 75, the passage on 74.
    notice = generate_text("notice", 9, "bb")
    passage = generate_text("passage", 9, "cc")
    rows, expected = [], []
    for page_id, n in enumerate([*range(200), *[0, 199] * 100]):
        first = f"a{n} {generate_text(n, 30)} b{n}"
        last = f"c{n} {generate_text(n + 0.5, 30)} d{n}"
        line = " ".join([first, *[notice] * (n < 75), *[passage] * (n >= 126), last])
        html = f"<nav>visit {page_id // 4}</nav><article><p>{line}</p></article>"
        rows.append(
            {"page_id": page_id, "url": f"//large.example/{page_id}", "html": html}
        )
        expected.append(
            (page_id, f"{first} {last}", 9) if n < 75 else (page_id, line, 0)
        )

    result_df = extract_main_text(
        table(rows, PAGE_SCHEMA), pages_per_array=pages_per_array
    )
    assert sorted(map(tuple, result_df.drop("url").collect())) == expected


def test_keeps_article_and_removes_template_from_revisions(table):
    footer = generate_text("footer", 30, "bb")
    rows = []
    expected = []

    def add_page(host: str, tag: str, lines: list[str], boilerplate: str = "") -> None:
        html = (
            f"<{tag}>{''.join(f'<p>{line}</p>' for line in lines)}{boilerplate}</{tag}>"
        )
        rows.append({"page_id": len(rows), "url": f"//{tag}.{host}/", "html": html})
        expected.append("\n".join(lines))

    for tag in ("article", "div"):
        for count in (5, 12, 300):
            for n in range(count):
                add_page(
                    f"only{count}", tag, [generate_text("story", 120), f"Revision {n}"]
                )
                add_page(
                    f"mixed{count}",
                    tag,
                    [generate_text("story", 120), f"Revision {n}"],
                    footer,
                )
            for n in range(6):
                add_page(
                    f"mixed{count}", tag, [f"{generate_text(n, 60)} end{n}"], footer
                )
    actual = (
        extract_main_text(table(rows, PAGE_SCHEMA), pages_per_array=100)
        .orderBy("page_id")
        .collect()
    )
    assert [page.text for page in actual] == expected


def test_removes_ambiguous_block_only_if_repeated_within_host(table):
    def make_page(n: int) -> dict:
        body = f"<h2><a href=#s>Part{n}</a></h2><p>{generate_text(n)}<p><a href=/print>Print</a>"
        return {
            "page_id": n,
            "url": "//host.example/",
            "html": f"<article>{body}</article>",
        }

    result_df = extract_main_text(
        table([make_page(n) for n in range(3)], PAGE_SCHEMA)
    ).orderBy("page_id")
    assert [row.text for row in result_df.collect()] == [
        f"Part{n}\n{generate_text(n)}" for n in range(3)
    ]


def reference_main_texts(pages: list[str]) -> list[str]:
    """Return the main text of one host's distinct pages, using the ``TemplateConfig`` rules."""
    blocks = [extract_page_blocks(html) for html in pages]
    streams = [
        [
            (token, block_index if ">" not in token else None, role)
            for block_index, (tag, line, role) in enumerate(page)
            for token in [f"{tag}>"] * (5 if role == DOUBTFUL else 1) + line.split()
        ]
        for page in blocks
    ]

    def get_ngrams(stream) -> list[tuple]:
        return [
            tuple(token[0] for token in stream[n : n + 6])
            for n in range(len(stream) - 5)
        ]

    def find_frequent_ngrams(subset) -> dict:
        min_pages = max(
            2, min(len(subset), math.ceil(0.3 * len(subset) + math.sqrt(len(subset))))
        )
        counts = Counter(
            ngram for stream in subset for ngram in set(get_ngrams(stream))
        )
        return {ngram: count for ngram, count in counts.items() if count >= min_pages}

    def get_page_counts(stream, ngram_counts: dict) -> list[int]:
        counts = [ngram_counts.get(ngram, 0) for ngram in get_ngrams(stream)]
        max_counts = (
            max(counts[max(n - 5, 0) : n + 1], default=0) for n in range(len(stream))
        )
        return [
            count * (token[1] is not None) for token, count in zip(stream, max_counts)
        ]

    def is_duplicate(stream, ngram_counts: dict) -> bool:
        words = [
            (t[2], n > 0)
            for t, n in zip(stream, get_page_counts(stream, ngram_counts))
            if t[1] is not None
        ]
        article_flags = [repeated for role, repeated in words if role == ARTICLE]
        content_flags = [repeated for role, repeated in words if role != FURNITURE]
        return (
            sum(article_flags) > 0.5 * len(article_flags)
            if article_flags
            else sum(content_flags) > 0.85 * len(content_flags)
        )

    frequent_in_all = find_frequent_ngrams(streams)
    frequent_in_originals = find_frequent_ngrams(
        [stream for stream in streams if not is_duplicate(stream, frequent_in_all)]
    )
    template = {
        ngram: count
        for ngram, count in frequent_in_originals.items()
        if ngram in frequent_in_all
    }

    def extract_text(stream) -> str:
        min_pages = math.inf if is_duplicate(stream, template) else 5
        counts = zip(stream, get_page_counts(stream, template))
        repeated = [
            count >= (min_pages if token[2] == ARTICLE else 1)
            for token, count in counts
        ]
        runs = [list(run) for _, run in groupby(repeated)]
        drop_mask = [flag and len(run) >= 6 for run in runs for flag in run]
        lines = []
        for block_index, group in groupby(
            zip(stream, repeated, drop_mask), key=lambda word: word[0][1]
        ):
            words, repeat_flags, drop_flags = zip(*group)
            if (
                block_index is not None
                and words[0][2] != FURNITURE
                and sum(repeat_flags) < 0.6 * len(words)
            ):
                lines.append(
                    " ".join(
                        word[0]
                        for word, dropped in zip(words, drop_flags)
                        if not dropped
                    )
                )
        return "\n".join(lines)

    return [extract_text(stream) for stream in streams]


def test_random_hosts_match_reference_implementation(table):
    rng, rows, expected = random.Random(8), [], []
    html_formats = [
        "<p>{}</p>",
        "<div>{} {}</div>",
        "<nav>{}</nav>",
        "<p class=a-share>{}</p>",
    ]
    for host in range(30):
        shared_passages = [
            (generate_text(f"{host} {n}", rng.randrange(2, 30)), rng.random())
            for n in range(6)
        ]
        pages = []
        for n in range(rng.randrange(1, 25)):
            parts = [
                f"<p>p{n} {generate_text(rng.random(), rng.choice([0, 20, 90]))}</p>"
            ]
            for index, (passage, probability) in enumerate(shared_passages):
                if rng.random() < probability:
                    parts.append(
                        html_formats[index % 4].format(
                            passage, generate_text(rng.random(), 9)
                        )
                    )
            pages.append(("<article>" if host % 2 else "") + "".join(parts))
        expected += reference_main_texts(pages)
        rows += [{"url": f"//host{host}/", "html": html} for html in pages]
    pages_df = table([row | {"page_id": n} for n, row in enumerate(rows)], PAGE_SCHEMA)
    actual = extract_main_text(pages_df, pages_per_array=7).orderBy("page_id").collect()
    assert [page.text for page in actual] == expected
    assert sum(page.n_template_words > 0 for page in actual) > 100


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table([], PAGE_SCHEMA)).collect() == []
