"""Finding and removing benchmark passages in training documents, with built-in functions only.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A to Z
lower-cased. A benchmark item gives one phrase for every ``window`` consecutive words, or a single
phrase if it is shorter. The phrases are broadcast by their hash, every window of every document probes
them, and a hit is verified word by word. If they are too large for that, a Bloom filter of their hashes,
whose size is bounded, is broadcast instead, and only the windows that pass it are shuffled to be verified.

In all functions a null text has no words, each row is judged by its own text whatever its id, and
an empty benchmark hits nothing.
Texts of any length are searched whole, repeated rows share their fate, no rows give no rows, and
other columns play no part, whatever their names.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    fits_broadcast,
    text_digest,
    sanitized_text,
)
from backboard.operators.joins import skew_safe_join
from backboard.session import stage

NGRAM_SIZE = 10
NGRAMS_PER_CHUNK = 256

# The Bloom filter has at most this many rows of nine longs, however large the benchmark is.
FILTER_BLOCKS = 350_003

# The ASCII characters that are neither letter nor digit.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` are the places, from 0, of the words inside any benchmark phrase. ``item_ids`` are
    the distinct items whose phrases occur; an item with a null id hits words but is not listed.
    """
    overlaps = _aggregate_overlaps(documents, benchmark, window)
    n_words = F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    counted = documents.select(
        "doc_id", text_digest(F.col("text")).alias("digest"), n_words.alias("n_words")
    )
    return skew_safe_join(counted, overlaps, ["digest"], "left").select(
        "doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """The rows, unchanged, in which no benchmark phrase occurs."""
    hit = stage(
        _find_ngram_matches(documents, benchmark, window).select("digest").distinct()
    )
    return documents.join(
        broadcast_if_small(hit, 32),
        text_digest(documents["text"]) == hit["digest"],
        "left_anti",
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """All rows, with each hit word and the separators behind it taken out of ``text``. The rest stays as written."""
    hit = stage(_aggregate_overlaps(documents, benchmark, window).drop("item_ids"))
    text = documents["text"]
    hit_words = hit["hit_words"]

    def unhit(pieces: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), hit_words)
        return F.array_join(F.transform(places, lambda place: F.get(pieces, place)), "")

    # As the argument of a lambda, the pieces are cut once per text instead of once per word.
    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    rest = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.transform(F.array(pieces), unhit)[0],
    )
    cleaned = F.when(hit_words.isNull(), text).otherwise(rest)
    small = broadcast_if_small(hit, 32 + 4 * F.size("hit_words"))
    joined = documents.join(small, text_digest(text) == hit["digest"], "left")
    return joined.withColumn("text", cleaned).drop(hit["digest"], hit_words)


def apply_bloom_filter(rows: DataFrame, known: DataFrame) -> DataFrame:
    """All ``rows`` whose 64-bit ``hash`` is in ``known``, and few others. ``rows`` are not shuffled.

    This is a blocked Bloom filter (Putze et al., 2007): a hash picks a block of eight longs and one bit
    in each. Of the other rows, 0.05% pass with ten million known hashes, and 2% with twenty million.
    """
    block = F.pmod("hash", F.lit(FILTER_BLOCKS)).alias("block")
    bits = {
        f"bits_{at}": F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {at}) & 63))")
        for at in range(16, 64, 6)
    }
    blocks = known.groupBy(block).agg(
        *(F.bit_or(bit).alias(name) for name, bit in bits.items())
    )
    all_set = reduce(
        and_, (F.col(name).bitwiseAND(bit) != 0 for name, bit in bits.items())
    )
    return (
        rows.select("*", block)
        .join(F.broadcast(blocks), "block")
        .filter(all_set)
        .select(*rows.columns)
    )


def _aggregate_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """One row per distinct contaminated text. Its sets are bounded by the text, however many copies it has."""

    def united(lists: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(lists))))

    return (
        _find_ngram_matches(documents, benchmark, window)
        .groupBy("digest")
        .agg(
            united(F.expr("sequence(start, start + length - 1)")).alias("hit_words"),
            united(F.col("item_ids")).alias("item_ids"),
        )
    )


def _find_ngram_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Each verified occurrence: the text's ``digest``, ``start`` and ``length`` in words, and the ``item_ids``."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        F.col("item_id").alias("owner"), _extract_words().alias("words")
    )
    phrases = stage(
        _explode_ngrams(items, F.array(F.least(F.size("words"), F.lit(window))), window)
        .groupBy(F.col("phrase").alias("known"), "hash")
        .agg(F.collect_set("owner").alias("item_ids"))
    )
    lengths = sorted(
        length for (length,) in phrases.select(F.size("known")).distinct().collect()
    )
    phrase_bytes = F.octet_length(F.to_json(F.struct("known", "item_ids"))) + 16 * (
        window + F.size("item_ids")
    )

    texts = documents.select(
        text_digest(F.col("text")).alias("owner"), _extract_words().alias("words")
    )
    windows = _explode_ngrams(texts, F.lit(lengths).cast("array<int>"), window)
    if fits_broadcast(phrases, phrase_bytes):
        probed = windows.join(F.broadcast(phrases), "hash")
    else:
        probed = apply_bloom_filter(windows, phrases).join(
            phrases.hint("shuffle_hash"), "hash"
        )
    # Written as an equality, the check would become part of the join key and be paid for at every window.
    verified = F.array_contains(F.array("known"), F.col("phrase"))
    return probed.filter(verified).select(
        F.col("owner").alias("digest"), "start", "length", "item_ids"
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(texts: DataFrame, lengths: Column, longest: int) -> DataFrame:
    """Every run of ``words`` that has one of ``lengths``: ``owner``, ``start``, ``length``, ``phrase`` and ``hash``.

    Texts are first cut into overlapping chunks, so that no window's row carries a whole long text.
    """
    firsts = F.sequence(F.lit(0), F.size("words"), F.lit(NGRAMS_PER_CHUNK))
    chunks = F.transform(
        firsts,
        lambda first: F.slice("words", first + 1, NGRAMS_PER_CHUNK + longest - 1),
    )
    last_place = F.least(F.size("chunk") - F.col("length"), F.lit(NGRAMS_PER_CHUNK - 1))
    return (
        texts.select("owner", "words", lengths.alias("lengths"))
        .select("owner", "lengths", F.posexplode(chunks).alias("number", "chunk"))
        .withColumn("length", F.explode_outer("lengths"))
        .filter("length BETWEEN 1 AND size(chunk)")
        .withColumn("place", F.explode(F.sequence(F.lit(0), last_place)))
        .select(
            "owner",
            (F.col("number") * NGRAMS_PER_CHUNK + F.col("place")).alias("start"),
            "length",
            F.slice("chunk", F.col("place") + 1, F.col("length")).alias("phrase"),
        )
        .withColumn("hash", F.xxhash64("phrase"))
    )
