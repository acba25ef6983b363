"""Finding benchmark passages in training texts by spaced seeds, with built-in functions only.

A *mask* such as ``1110010111`` picks words out of a run and ignores the others, and the hash of
the picked words is a *seed*. A family of masks can be chosen so that, wherever a few words of a
window are replaced, one mask fits between them (Kucherov, Noé and Roytberg, 2005). Equal seeds
then find every such window, and the words around each hit are compared to confirm it. Where many
items have one seed, the comparison itself is made by hash, so that no text meets all of them.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetally.llm.membership import flag_bloom_matches, filter_bloom_matches
from lanetally.llm.tasks import sanitize_text_column
from lanetally.operators.rows import skew_join, union_all, with_column_evaluated_once
from lanetally.scratch import materialize

# Scripts without spaces between words, as ranges because Java looks up script names slowly.
_UNSPACED = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"  # Thai, Lao, Myanmar, Khmer
    r"\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{AA60}-\x{AADF}"  # Tai scripts, more of Myanmar
    r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}"  # Balinese, Javanese, more of Myanmar
    r"\x{3005}-\x{312F}\x{31A0}-\x{31FF}\x{FF66}-\x{FF9F}"  # kana, Bopomofo
    r"\x{3400}-\x{A4CF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"  # Han, Yi
)
_SPACED_LETTER = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED}]]"
_WORD = rf"(?:[a-z0-9]++|{_SPACED_LETTER})++|[\p{{L}}\p{{N}}]\p{{M}}*+"


@dataclass(frozen=True)
class SeedFamily:
    """Masks that find every run of ``window`` words with up to ``substitutions`` replaced."""

    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + place for place in picked}
            for picked in self.picked
            for shift in range(self.window - picked[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask fits a window whose words {replaced} are replaced"
                )

    @property
    def picked(self) -> list[list[int]]:
        """Per mask, the places of the words that it picks."""
        return [
            [place for place, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def core(self) -> list[int]:
        """The places that every mask picks. No seed can agree where these words do not."""
        return sorted(set.intersection(*map(set, self.picked)))

    @property
    def shortest(self) -> int:
        return min(picked[-1] + 1 for picked in self.picked)


SHORT_ITEMS = SeedFamily(masks=("11111", "110111", "111011"), window=7, substitutions=1)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    short_family: SeedFamily = SHORT_ITEMS,
) -> DataFrame:
    """``doc_id, item_id, first_word, n_words``: where texts repeat items ``(item_id, text)``.

    Words are runs of letters and digits in lower case, numbered from 0; in scripts without spaces
    each character, with its marks, is one. A row reaches from the first to the last confirmed
    window in which a text and an item keep in step. An item shorter than the window of ``family``
    must occur whole, with no more words replaced than ``short_family`` allows. One shorter than
    both windows is a *phrase*, which only ``flag_contaminated`` looks for. A null or empty text
    matches nothing, and repeated rows count once.

    This lists every pair, so give it the documents to be examined rather than a corpus.
    """
    texts = documents.select(_document_key().alias("document"), _words())
    windows = union_all(
        _matching_windows(hits.join(items, "seed"), searched)
        for searched, hits, items in _search_seed_families(
            texts, benchmark, family, short_family
        )
    )
    first = F.min("start")
    end = F.max(F.col("start") + F.col("window"))
    in_step = windows.groupBy("document", "item_id", "step")
    overlaps = in_step.agg(first.alias("first_word"), (end - first).alias("n_words"))
    return overlaps.select("document.doc_id", "item_id", "first_word", "n_words")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    **options,
) -> DataFrame:
    """``doc_id, contaminated, overlap_words, item_id, phrase_id`` for every row.

    ``overlap_words`` counts the words in the windows that ``benchmark_overlaps`` confirms, and
    ``item_id`` is the smallest item with one. ``phrase_id`` is the smallest phrase that occurs
    whole and unchanged. That may be chance, so it contaminates only if it has ``min_words`` (5) or
    is the whole text. The work is linear even if all items and texts share an instruction.

    A null or empty text is clean, and a long one is searched whole. Rows with a null or shared id
    are judged by their texts. Other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(_document_key().alias("document"))
    found = materialize(_find_contamination(documents, benchmark, family, **options))
    return rows.join(found, "document", "left").select(
        "document.doc_id",
        F.col("contaminated").eqNullSafe(True).alias("contaminated"),
        F.zeroifnull("overlap_words").alias("overlap_words"),
        "item_id",
        "phrase_id",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    **options,
) -> DataFrame:
    """The rows that ``flag_contaminated`` clears. Only rows that may have to go are shuffled."""
    found = _find_contamination(documents, benchmark, family, **options).filter(
        "contaminated"
    )
    found = materialize(found.select("document"))
    rows = documents.select(
        _document_key().alias("document"), F.struct("*").alias("row")
    )
    rows = flag_bloom_matches(rows, "document", found, "suspect")
    cleared = rows.filter("suspect").join(found, "document", "left_anti")
    return rows.filter(~F.col("suspect")).select("row.*").union(cleared.select("row.*"))


def _document_key() -> Column:
    """Tells rows apart even if their ids are null or equal."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily,
    short_family: SeedFamily = SHORT_ITEMS,
    min_words: int = 5,
    items_per_seed: int = 16,
) -> DataFrame:
    """The columns of ``flag_contaminated`` for each ``document`` in which anything was found."""
    texts = documents.select(_document_key().alias("document"), _words())
    windows = union_all(
        _verify_windows(hits, items, searched, items_per_seed)
        for searched, hits, items in _search_seed_families(
            texts, benchmark, family, short_family
        )
    )
    windows = windows.groupBy("document", "start").agg(
        F.max(F.col("start") + F.col("window")).alias("end"),
        F.min("item_id").alias("item_id"),
    )
    earlier = Window.partitionBy("document").orderBy("start")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0))
    windows = windows.withColumns({"new_words": new_words, "contaminated": F.lit(True)})

    items = benchmark.select("item_id", _words())
    phrases = items.filter(
        F.size("words").between(1, min(family.window, short_family.window) - 1)
    )
    found = union_all(
        [windows, _find_exact_phrases(texts, phrases, min_words)]
    ).groupBy("document")
    return found.agg(
        F.bool_or("contaminated").alias("contaminated"),
        F.sum("new_words").alias("overlap_words"),
        *(F.min(name).alias(name) for name in ("item_id", "phrase_id")),
    )


def _search_seed_families(
    texts: DataFrame, benchmark: DataFrame, family: SeedFamily, short_family: SeedFamily
) -> Iterator[tuple[SeedFamily, DataFrame, DataFrame]]:
    """Each family that is needed, with the hits in the texts and the seeds of its items."""
    items = benchmark.select("item_id", _words())
    n_words = F.size("words")
    yield family, *_find_seed_hits(
        texts, items.filter(n_words >= family.window), family, family.window
    )
    short_items = items.filter(n_words.between(short_family.window, family.window - 1))
    if not short_items.isEmpty():
        yield short_family, *_find_seed_hits(
            texts, short_items, short_family, family.window - 1
        )


def _find_seed_hits(
    texts: DataFrame, items: DataFrame, family: SeedFamily, width: int
) -> tuple[DataFrame, DataFrame]:
    """Seeds with their contexts, for windows of ``width`` words or a whole shorter item."""
    items = _explode_seeds(_explode_core_hashes(items.distinct(), family), family)
    window = F.least(F.size("words"), F.lit(width)).alias("window")
    context = _seed_context_columns("item", family, width)
    items = materialize(items.select("core", "seed", "item_id", window, *context))

    # One filter spares most places their seeds, and another stops nearly all others in the task.
    seeds = _explode_seeds(
        filter_bloom_matches(_explode_core_hashes(texts, family), "core", items), family
    )
    context = _seed_context_columns("text", family, width)
    return (
        filter_bloom_matches(seeds, "seed", items).select("seed", "document", *context),
        items,
    )


def _verify_windows(
    hits: DataFrame, items: DataFrame, family: SeedFamily, items_per_seed: int
) -> DataFrame:
    """``document, start, window, item_id``: every window that matches, with at least its smallest
    item. A hit is compared with each item of its seed unless those are many."""
    common = (
        items.groupBy("seed", "window").count().filter(F.col("count") > items_per_seed)
    )
    common = materialize(common.drop("count"))
    (width,) = common.agg(F.max("window")).first()
    if width is None:
        # Adaptive execution splits the hits of a much-copied passage; salts would copy every item.
        return _matching_windows(hits.join(items, "seed"), family)

    hits = materialize(hits)
    compared = hits.join(items.join(common, common.columns, "left_anti"), "seed")
    theirs = _explode_context_windows(
        items.join(common, common.columns), "item"
    ).groupBy("words")
    theirs = _explode_wildcard_hashes(
        theirs.agg(F.min("item_id").alias("item_id")), family, width
    )
    theirs = materialize(
        theirs.groupBy("blanked").agg(F.min("item_id").alias("item_id"))
    )
    ours = _explode_context_windows(
        skew_join(hits, common, ["seed"], ["document"], "inner"), "text"
    )
    ours = _explode_wildcard_hashes(
        ours.select("document", "start", "window", "words").distinct(), family, width
    )
    looked_up = skew_join(
        ours.drop("words"), theirs, ["blanked"], ["document"], "inner"
    )
    return union_all([_matching_windows(compared, family), looked_up])


def _explode_context_windows(seeds: DataFrame, side: str) -> DataFrame:
    """The ``start`` and the ``words`` of every window in a seed's context."""
    context = F.col(f"{side}_words")
    shift = F.col("shift")
    spare = F.size(context) - F.col("window")
    windows = seeds.withColumn(
        "shift", F.explode(F.when(spare >= 0, F.sequence(F.lit(0), spare)))
    )
    start = F.col(f"{side}_place") - F.col(f"{side}_lead") + shift
    return windows.withColumns(
        {"start": start, "words": F.slice(context, shift + 1, "window")}
    )


def _explode_wildcard_hashes(
    windows: DataFrame, family: SeedFamily, width: int
) -> DataFrame:
    """A row for every way to leave out as many words as may be replaced, with a hash of the rest.

    Two windows match if and only if they have one of these in common.
    """
    hashes = F.transform("words", lambda word, place: F.xxhash64(place, word))
    windows = with_column_evaluated_once(windows, "hashes", hashes)
    whole = F.aggregate(
        "hashes", F.xxhash64(F.size("hashes")), lambda a, b: a.bitwiseXOR(b)
    )
    choices = json.dumps(list(combinations(range(width), family.substitutions)))
    windows = with_column_evaluated_once(windows, "blanked", whole).withColumn(
        "left_out", F.explode(F.from_json(F.lit(choices), "array<array<int>>"))
    )
    rest = F.col("blanked")
    for number in range(family.substitutions):
        rest = rest.bitwiseXOR(F.get("hashes", F.col("left_out")[number]))
    return (
        windows.withColumn("blanked", rest)
        .dropna(subset="blanked")
        .drop("hashes", "left_out")
    )


def _find_exact_phrases(
    texts: DataFrame, phrases: DataFrame, min_words: int
) -> DataFrame:
    """``document, phrase_id, contaminated`` wherever a text has a phrase word for word."""
    lengths = [
        length for (length,) in phrases.select(F.size("words")).distinct().collect()
    ]
    phrases = phrases.groupBy(F.col("words").alias("run")).agg(
        F.min("item_id").alias("phrase_id")
    )
    if not lengths:
        return phrases.select("phrase_id").limit(0)
    phrases = materialize(phrases)

    n_words, length = F.size("words"), F.col("length")
    places = texts.select("*", F.posexplode("words").alias("place", "word"))
    places = filter_bloom_matches(
        places, "word", phrases.select(F.col("run")[0].alias("word"))
    )
    runs = places.withColumn("length", F.explode(F.lit(lengths)))
    runs = runs.filter(F.col("place") + length <= n_words).select(
        "document",
        F.slice("words", F.col("place") + 1, length).alias("run"),
        ((length >= min_words) | (length == n_words)).alias("contaminated"),
    )
    return skew_join(
        filter_bloom_matches(runs, "run", phrases),
        phrases,
        ["run"],
        ["document"],
        "inner",
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text_column()), F.lit(_WORD), 0).alias(
        "words"
    )


def _explode_core_hashes(rows: DataFrame, family: SeedFamily) -> DataFrame:
    """A row for every ``place`` of ``words``, with the hash of the masks' ``core`` there."""
    places = F.sequence(
        F.lit(0), F.greatest(F.size("words") - family.shortest, F.lit(0))
    )
    return rows.withColumn("place", F.explode(places)).withColumn(
        "core", _hash_seed(0, family.core)
    )


def _explode_seeds(places: DataFrame, family: SeedFamily) -> DataFrame:
    """A row for the ``seed`` of every mask at each place."""
    seeds = (_hash_seed(number, picked) for number, picked in enumerate(family.picked))
    return places.withColumn("seed", F.explode(F.array(*seeds)))


def _hash_seed(mask_number: int, picked: list[int]) -> Column:
    words = (F.get("words", F.col("place") + ahead) for ahead in picked)
    return F.xxhash64(F.lit(mask_number), *words)


def _seed_context_columns(side: str, family: SeedFamily, width: int) -> list[Column]:
    """A seed's ``place``, the ``words`` of all windows that can hold it, and how many ``lead``."""
    place = F.col("place")
    lead = F.least(place, F.lit(width - family.shortest))
    words = F.slice("words", place - lead + 1, lead + width)
    return [
        place.alias(f"{side}_place"),
        lead.alias(f"{side}_lead"),
        words.alias(f"{side}_words"),
    ]


def _matching_windows(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """A row, with its ``start`` in the text, per window around a hit that is close enough."""
    sides = ("text", "item")
    window = F.col("window")
    shift = F.col("shift")
    lead = F.least("text_lead", "item_lead")
    length = lead + F.least(
        *(F.size(f"{side}_words") - F.col(f"{side}_lead") for side in sides)
    )
    lined_up = (
        F.slice(f"{s}_words", F.col(f"{s}_lead") - lead + 1, length) for s in sides
    )
    compared = hits.select(
        "document",
        "item_id",
        "window",
        (F.col("text_place") - F.col("item_place")).alias("step"),
        (F.col("text_place") - lead).alias("start"),
        F.zip_with(*lined_up, lambda ours, theirs: ours == theirs).alias("agrees"),
    )

    spare = F.size("agrees") - window
    replaced = F.size(F.array_remove(F.slice("agrees", shift + 1, window), True))
    return (
        compared.withColumn(
            "shift", F.explode(F.when(spare >= 0, F.sequence(F.lit(0), spare)))
        )
        .filter(replaced <= family.substitutions)
        .withColumn("start", F.col("start") + shift)
    )
