"""Detect benchmark contamination with a prefix-filtered set join, using only the DataFrame API.

Each benchmark window is a set of shingles at known offsets. A passage containing enough of them
must contain one of the rarest few (the prefix), so only those are joined with the corpus. Each
match gives a candidate window position, which is dropped if it extends outside the document and
otherwise verified word by word. Corpus shingles are never shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.frames import lower_ascii, row_key, text_or_empty, join_results
from meterhouse.llm.spans import covered_length, merge_spans
from meterhouse.sources.scratch import Store, stored, working_tables

# Words are runs of ASCII alphanumerics and non-ASCII characters. Separators are listed individually
# because Java matches single characters with a lookup table but ranges with a slow chain of calls.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

BROADCAST_BYTES = 64 * 1024 * 1024
INDEX_ENTRY_BYTES = 48


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the word spans in each document that match a benchmark window.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole item if it is
    shorter. It matches an equally long passage with at least a ``containment`` fraction of its
    shingles at the same offsets; 1 requires identical words. ASCII letters are case-insensitive.

    Adds ``n_words``, ``hit_spans`` (merged ranges of word positions), their total ``n_hit``, the
    sorted, distinct ``item_ids`` and ``contaminated``. Null texts in either input count as empty.
    An item with a null ``item_id`` flags words but is not listed. Duplicate ids and rows are allowed.

    :param broadcast_bytes: size limit for each broadcast index. The benchmark is split into enough
        chunks to stay within it, and the chunks are joined sequentially.
    """
    if not (0 < containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "needs 0 < containment <= 1 and 1 <= shingle_words <= window_words"
        )
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    corpus = docs.select(key.alias("key"), _words(text).alias("words"))

    with working_tables(docs.sparkSession) as store:
        item_windows = store(_item_windows(benchmark, window_words))
        windows = store(_shingle_sets(item_windows, shingle_words, containment))
        widths, index_bytes = windows.agg(
            F.collect_set("width"), F.sum("bytes")
        ).first()
        num_chunks = max(math.ceil((index_bytes or 0) / broadcast_bytes), 1)
        chunk_id = F.pmod(F.xxhash64("window"), F.lit(num_chunks))
        shingles = _corpus_shingles(corpus, widths or [shingle_words])
        max_shingles = window_words - shingle_words + 1
        matches = [
            _find_occurrences(
                shingles, windows.filter(chunk_id == i), max_shingles, store
            )
            for i in range(num_chunks)
        ]
        doc_matches = stored(
            _aggregate_by_document(reduce(DataFrame.union, matches), item_windows)
        )

    docs_with_counts = docs.withColumn("n_words", F.size(_words(text)).cast("long"))
    array_defaults = {
        name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
    }
    annotated = join_results(docs_with_counts, key, doc_matches).withColumns(
        array_defaults
    )
    return annotated.withColumns(
        {"n_hit": covered_length("hit_spans"), "contaminated": F.size("hit_spans") > 0}
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _word_hashes(words_col: str) -> Column:
    """Hash words case-insensitively. Lowercasing all letters is faster than ASCII only."""
    return F.transform(words_col, lambda word: F.xxhash64(F.lower(word)))


def _shingle_key(position_col: str) -> Column:
    """Build the join key for the shingle of ``width`` words at a position in ``hashes``."""
    return F.xxhash64(
        "width", F.slice("hashes", F.col(position_col) + 1, "width")
    ).alias("token")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with window words joined by spaces."""
    items = benchmark.select(
        "item_id", _words(lower_ascii(text_or_empty("text"))).alias("words")
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start"
    )
    window_expr = f"array_join(slice(words, start, {window_words}), ' ') AS window"
    windows = items.selectExpr("*", start_expr).selectExpr("item_id", window_expr)
    return windows.filter("window <> ''").distinct()


def _shingle_sets(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct window with its ``shingles``, matches ``needed`` and index ``bytes``."""
    prefix_size = "(size(shingles) - needed + 1)"
    entry_bytes = (
        f"((width + 1) * octet_length(window) + size(shingles) * {INDEX_ENTRY_BYTES})"
    )
    derived_columns = {
        "words": "split(window, ' ')",
        "length": "size(words)",
        "width": f"least(length, {shingle_words})",
        "shingles": """transform(sequence(1, length - width + 1),
                                 start -> array_join(slice(words, start, width), ' '))""",
        "needed": f"int(ceil(size(shingles) * CAST({containment} AS DECIMAL(10, 9))))",
        "bytes": f"bigint({prefix_size}) * {entry_bytes}",
    }
    windows = item_windows.select("window").distinct()
    for name, expression in derived_columns.items():
        windows = windows.withColumn(name, F.expr(expression))
    return windows.withColumn("hashes", _word_hashes("words")).drop("words")


def _corpus_shingles(corpus: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode documents into one shingle ``token`` per position and width, keeping ``words``."""
    hashed = corpus.withColumn("hashes", _word_hashes("words"))
    # posexplode_outer stops Spark from tokenizing each text again just to filter out empty arrays.
    exploded = hashed.withColumn("width", F.explode(F.lit(list(widths)))).select(
        "*", F.posexplode_outer("hashes").alias("place", "hash")
    )
    return exploded.select("key", "words", "place", _shingle_key("place"))


def _find_occurrences(
    shingles: DataFrame, windows: DataFrame, max_shingles: int, store: Store
) -> DataFrame:
    """Locate ``windows`` in the documents. Their index must be small enough to broadcast."""
    entries = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    entries = entries.select("window", "offset", _shingle_key("offset"))
    join_keys = F.broadcast(entries.select("token").distinct())
    frequencies = store(
        shingles.select("token").join(join_keys, "token").groupBy("token").count()
    )

    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    prefixes = (
        entries.join(frequencies, "token", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .join(windows, "window")
        .filter("count > 0 AND rarity <= size(shingles) - needed + 1")
        .select("token", "offset", "window", "length", "width", "shingles", "needed")
    )

    start = F.col("place") - F.col("offset")
    stop = start + F.col("length")
    # Unrolled because a lambda would break whole-stage codegen and copy the words per position.
    match_count = sum(
        lower_ascii(F.array_join(F.slice("words", start + offset + 1, "width"), " "))
        .eqNullSafe(F.get("shingles", offset))
        .cast("int")
        for offset in range(max_shingles)
    )
    in_bounds = (start >= 0) & (stop <= F.size("words"))
    return store(
        shingles.join(F.broadcast(store(prefixes)), "token")
        .filter(F.when(in_bounds, match_count >= F.col("needed")))
        .select("key", "window", start.alias("start"), stop.alias("stop"))
    )


def _aggregate_by_document(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    items = (
        occurrences.select("key", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return merge_spans(occurrences.drop("window").distinct(), "hit_spans").join(
        items, "key"
    )
