"""Find passages of benchmark items in documents by winnowing.

Every run of ``GRAM`` words is hashed, and of each window of words the least hash is kept.
Equal windows keep equal hashes, so a document and an item that share a window share
a kept hash too, although few are kept.  Hashes that documents and items share lead to the
windows around them, which are then compared word by word.  Built from DataFrame
functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.session import ensure_checkpoint_dir

#: Letters, digits and all characters beyond ASCII, after A-Z became a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z became a-z.
_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW, GRAM = 10, 4
#: Hashes or windows of items up to which they are sent to every task (about 100 MB).
FEW = 1_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEPS = WINDOW - GRAM + 1


def lowered(text: Column) -> Column:
    """A-Z as a-z, and nothing else changed."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(lowered(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _paired(values: Column, step: int, pick: Callable[..., Column]) -> Column:
    """Each value combined with the one ``step`` places on."""
    return _once(values, lambda v: F.zip_with(v, F.slice(v, F.lit(step + 1), F.size(v)), lambda a, b: pick(a, b)))


def _sliding(values: Column, width: int, pick: Callable[..., Column]) -> Column:
    """Least or greatest of every ``width`` values in turn, by doubling."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = _paired(values, step, pick)
        size += step
    return values


def kept_hashes(words: Column) -> Column:
    """The least hash of each window: an array of ``hash``, its place ``at`` and the words around it.

    Those are the words of all windows that hold the run at ``at``.  NULL with
    fewer words than a window.
    """
    hashes = _paired(_paired(F.transform(words, lambda w: F.xxhash64(w)), 1, F.xxhash64), 2, F.xxhash64)
    edge = F.array_repeat(F.lit(None).cast("bigint"), _STEPS - 1)

    def kept(h: Column) -> Column:
        least = F.slice(_sliding(h, _STEPS, F.least), F.lit(1), F.size(h) - (WINDOW - 1))
        # a run is kept if some window around it has it as its least
        return _once(_sliding(F.concat(edge, least, edge), _STEPS, F.greatest), lambda g: F.array_compact(F.transform(h, lambda x, i: F.when(x == F.get(g, i), place(x, i)))))

    def place(x: Column, i: Column) -> Column:
        first = F.greatest(i - (_STEPS - 1), F.lit(0))
        return F.struct(x.alias("hash"), first.alias("at"), F.slice(words, first + 1, i + WINDOW - first).alias("words"))

    return F.when(F.size(words) >= WINDOW, _once(hashes, kept))


def whole_runs(words: Column, length: int) -> Column:
    """Every run of ``length`` words, laid out like :func:`kept_hashes`: for items shorter than a window."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: _once(F.slice(words, i + 1, F.lit(length)), lambda run: F.struct(F.xxhash64(F.array_join(run, " ")).alias("hash"), i.alias("at"), run.alias("words"))),
    )
    return F.when(F.size(words) >= length, runs)


def _windows(place: str) -> Column:
    """The windows within the words around a kept hash, with the places where they start and stop."""
    words = F.col(f"{place}.words")
    length = F.least(F.size(words), F.lit(WINDOW))
    start = F.col(f"{place}.at")
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: F.struct((start + i).alias("start"), (start + i + length).alias("stop"), F.array_join(F.slice(words, i + 1, length), " ").alias("window")),
    )


def _sized(rows: DataFrame) -> DataFrame:
    """Rows to join with: sent to every task only if they are few."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Count each document's words in passages that it shares with benchmark items.

    A passage is shared if ten words in a row are equal; an item with fewer words
    counts where all its words stand in a row.  Returns one row per document: ``id_col``, ``n_words``,
    ``n_hit`` (words in shared passages) and ``items`` (ids of the items, as sorted
    texts; each id once).

    NULL and empty texts have no words.  Documents that repeat an id are told apart
    by their texts; rows that repeat both are each returned.  Items without id count for
    ``n_hit`` but are not listed.  Without items nothing is hit.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    item_words = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words")).where(F.size("words") > 0).checkpoint()
    # at most nine
    short = [r[0] for r in item_words.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]

    def placed(words: Column) -> Column:
        parts = [kept_hashes(words), *[whole_runs(words, length) for length in sorted(short)]]
        none = F.array().cast("array<struct<hash:bigint,at:int,words:array<string>>>")
        return F.explode(F.concat(*[F.coalesce(p, none) for p in parts]))

    # an item is looked up by its windows, or as a whole if it has none
    own = item_words.where(F.size("words") >= WINDOW).select("item", F.explode(kept_hashes(F.col("words"))).alias("place"))
    for length in short:
        own = own.unionByName(item_words.where(F.size("words") == length).select("item", F.explode(whole_runs(F.col("words"), length)).alias("place")))
    own = own.checkpoint()
    hashes = own.select("place.hash").distinct()
    windows = own.select("item", F.explode(_windows("place")).alias("w")).groupBy("w.window").agg(F.collect_set("item").alias("items"))

    key = [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text")]
    places = docs.select(*key, words_of(text).alias("_words")).select("_id", "_text", placed(F.col("_words")).alias("place"))
    met = places.withColumn("hash", F.col("place.hash")).join(_sized(hashes), "hash", "left_semi")
    found = met.select("_id", "_text", F.inline(_windows("place"))).join(_sized(windows), "window")
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    by_doc = found.groupBy("_id", "_text").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))

    def covered(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["stop"] - F.greatest(span["start"], so_far["end"]), F.lit(0))
        return F.struct((so_far["hit"] + new).alias("hit"), F.greatest(so_far["end"], span["stop"]).alias("end"))

    hits = by_doc.select("_id", "_text", F.aggregate("spans", none, covered, lambda s: s["hit"]).alias("n_hit"), "items")
    counted = docs.select(*key, F.coalesce(F.regexp_count(text, F.lit(_ANY_CASE)), F.lit(0)).cast("bigint").alias("n_words")).alias("d")
    same = F.col("d._id").eqNullSafe(F.col("h._id")) & (F.col("d._text") == F.col("h._text"))
    return counted.join(hits.alias("h"), same, "left").select(
        F.col("d._id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
