"""License notice detection with MinHash LSH over sliding windows, using only built-in DataFrame functions.

Documents are split into shingle windows with 50% overlap. Templates are split into chunks short enough to always fit
inside one window, which gives a lower bound on the Jaccard similarity of chunk and window; the number of bands is
derived from that bound. A template becomes a candidate when one of its chunks shares a band with a window. Windows with
no template shingles cannot share a band and are skipped, and the rest are deduplicated across documents before hashing.

Candidates are verified by exact containment: the fraction of the template's shingles found in one span of the document.
Related licenses differ by only a few words, so several can match the same span; only the best match is reported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oresift.llm.corpus import DOCUMENT_KEY, save, save_with_metrics, texts
from oresift.llm.license_templates import TEMPLATES
from oresift.llm.sorted_arrays import count_below
from oresift.operators.relational import skew_join, with_columns_no_inline
from oresift.runtime import shuffle_partition_count

# Penalty per missing template shingle in a match's fit score, where each matched shingle counts as 1.
_MISSING_PENALTY = 2


@dataclass(frozen=True)
class ScanSettings:
    """Settings for the license scan.

    A template matches if a span of text contains at least ``min_containment`` of its ``shingle_words``-word shingles.
    Each window has ``window`` shingles and each band has ``band_rows`` MinHashes. A template chunk that reaches that
    containment in one location is missed by all bands with a probability of at most ``miss_probability``.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    window: int = 6
    band_rows: int = 2
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if self.window < 2 or self.window % 2 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "Use an even window, and a containment above 0 and up to 1."
            )

    def n_bands(self, min_chunk_size: int) -> int:
        """Return the number of LSH bands needed for chunks with at least ``min_chunk_size`` distinct shingles."""
        overlap = max(1, self.min_containment * min_chunk_size)
        similarity = min(overlap / (self.window + min_chunk_size - overlap), 0.99)
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - similarity**self.band_rows)
        )


def create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Create a DataFrame from (``license``, ``text``) pairs."""
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in templates
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _with_shingles(df: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` with an ordered array of its ``shingles``."""
    words = F.col("words")
    df = with_columns_no_inline(
        df, {"words": F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)}
    )
    shingles = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0))),
        lambda first_word, pos: F.concat_ws(
            " ", first_word, *(words[pos + offset] for offset in range(1, size))
        ),
    )
    return with_columns_no_inline(df.drop("text"), {"shingles": shingles}).drop("words")


def _chunk_shingles(shingles: Column, max_size: int) -> Column:
    """Split ``shingles`` evenly into chunks of at most ``max_size`` and deduplicate each chunk."""
    n_chunks = F.ceil(F.size(shingles) / max_size)

    def get_chunk(chunk_num: Column) -> Column:
        start, end = (
            F.floor(boundary * F.size(shingles) / n_chunks).cast("int")
            for boundary in (chunk_num - 1, chunk_num)
        )
        return F.array_distinct(F.slice(shingles, start + 1, end - start))

    return F.transform(F.sequence(F.lit(1), n_chunks), get_chunk)


def _with_lsh_bands(windows: DataFrame, n_bands: int, band_rows: int) -> DataFrame:
    """Explode each ``window`` into one row per LSH ``band``, a hash of the band index and its MinHashes."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "window", lambda shingle: F.xxhash64(shingle, band * band_rows + row)
            )
        )

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda band: F.xxhash64(
            band, *(minhash(band, row) for row in range(band_rows))
        ),
    )
    return (
        with_columns_no_inline(windows, {"bands": bands})
        .withColumn("band", F.explode("bands"))
        .drop("window", "bands")
    )


def _find_positions_by_lookup(
    documents: DataFrame, templates: DataFrame, size: int
) -> DataFrame:
    """Return documents containing a template shingle, with all their ``shingles`` and the hit positions in ``places``.

    Template shingles are collected to the driver, so this is only suitable for small template sets.
    """
    template_shingles = sorted(
        {
            shingle
            for row in templates.select("wanted").collect()
            for shingle in row.wanted
        }
    )
    positions = F.array_compact(
        F.transform(
            "shingles",
            lambda shingle, pos: F.when(shingle.isin(template_shingles), pos),
        )
    )
    return with_columns_no_inline(
        _with_shingles(documents, size), {"places": positions}
    ).filter(F.size("places") > 0)


def _find_positions_by_join(
    documents: DataFrame, templates: DataFrame, size: int
) -> DataFrame:
    """Join-based :func:`_find_positions_by_lookup` for large template sets. Hash collisions can only add positions."""
    shingle_hash = F.xxhash64("shingle").alias("shingle_hash")
    template_hashes = save(
        templates.select(F.explode("wanted").alias("shingle"))
        .select(shingle_hash)
        .distinct(),
        "shingles",
    )
    doc_shingles = _with_shingles(documents, size).select(
        *DOCUMENT_KEY, F.posexplode("shingles").alias("place", "shingle")
    )
    hits = skew_join(
        doc_shingles.select(*DOCUMENT_KEY, "place", shingle_hash),
        template_hashes,
        "shingle_hash",
        "left_semi",
    )
    positions = hits.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    return _with_shingles(
        skew_join(documents, positions, DOCUMENT_KEY, null_safe=True), size
    )


def _build_candidate_windows(df: DataFrame, window_size: int) -> DataFrame:
    """Return each document's hit positions (``places``), their shingles (``found``) and the covering ``windows``."""
    shingles = F.col("shingles")
    stride = window_size // 2

    def get_window_starts(pos: Column) -> Column:
        return F.array(
            F.greatest(pos - pos % stride - stride, F.lit(0)), pos - pos % stride
        )

    starts = F.array_distinct(F.flatten(F.transform("places", get_window_starts)))
    windows = F.transform(
        starts, lambda start: F.slice(shingles, start + 1, window_size)
    )
    hit_shingles = F.transform("places", lambda pos: shingles[pos])
    return df.select(
        *DOCUMENT_KEY, "places", hit_shingles.alias("found"), windows.alias("windows")
    )


def _find_matching_spans(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return a ``match``, with its positions in ``hits``, for each span that contains enough of a candidate template.

    A span ends at a run of non-template shingles that exceeds both the number of template shingles allowed to be
    missing and the number of shingles affected by changing a single word.
    """
    hit_shingles, template_shingles, positions, hit_indices = map(
        F.col, ("found", "wanted", "places", "numbers")
    )
    max_missing = F.size(template_shingles) - F.ceil(
        F.size(template_shingles) * settings.min_containment
    )
    max_gap = F.greatest(max_missing, F.lit(settings.shingle_words))

    def is_in_template(idx: Column) -> Column:
        return (
            F.get(template_shingles, count_below(template_shingles, hit_shingles[idx]))
            == hit_shingles[idx]
        )

    def is_span_boundary(idx: Column) -> Column:
        return F.coalesce(
            positions[F.get(hit_indices, idx)] - positions[F.get(hit_indices, idx - 1)]
            > max_gap + 1,
            F.lit(True),
        )

    def split_spans(bounds: Column) -> Column:
        starts = F.slice(bounds, 1, F.size(bounds) - 1)
        return F.transform(
            starts,
            lambda start, idx: F.slice(hit_indices, start + 1, bounds[idx + 1] - start),
        )

    prefiltered = candidates.filter(
        F.size(F.array_intersect(template_shingles, hit_shingles))
        / F.size(template_shingles)
        >= settings.min_containment
    )
    matching_indices = F.filter(
        F.sequence(F.lit(0), F.size(hit_shingles) - 1), is_in_template
    )
    with_bounds = with_columns_no_inline(prefiltered, {"numbers": matching_indices})
    with_bounds = with_columns_no_inline(
        with_bounds,
        {
            "bounds": F.filter(
                F.sequence(F.lit(0), F.size(hit_indices)), is_span_boundary
            )
        },
    )
    n_matched = F.size(
        F.array_distinct(F.transform("span", lambda idx: hit_shingles[idx]))
    )
    n_shingles = F.size(template_shingles)
    match = F.struct(
        (n_matched - _MISSING_PENALTY * (n_shingles - n_matched)).alias("fit"),
        (n_matched / n_shingles).alias("containment"),
        n_shingles.alias("n_shingles"),
        "license",
        F.transform("span", lambda idx: positions[idx]).alias("hits"),
    )
    matches = with_columns_no_inline(
        with_bounds.withColumn("span", F.explode(split_spans(F.col("bounds")))),
        {"match": match},
    )
    return matches.filter(
        F.col("match.containment") >= settings.min_containment
    ).select(*DOCUMENT_KEY, "match")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the non-dominated matches within each cluster of overlapping spans.

    A match is dominated by a match for another license that has a higher fit score and either covers all its hits, or
    covers most of them with a higher containment. Two adjacent notices for related licenses are therefore both kept,
    because each has a few hits that the other's template does not cover.
    """
    match = F.col("match")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(F.col("match.hits")[0])
    prev_max_end = F.max(F.element_at("match.hits", -1)).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    clustered = matches.withColumn(
        "opens", F.coalesce(prev_max_end < match["hits"][0], F.lit(True))
    )
    clustered = clustered.withColumn("cluster", F.count_if("opens").over(doc_window))
    clusters = clustered.groupBy(*DOCUMENT_KEY, "cluster").agg(
        F.collect_set(match).alias("rivals")
    )

    def dominates(other: Column, current: Column) -> Column:
        n_uncovered = F.size(F.array_except(current["hits"], other["hits"]))
        is_covered = (n_uncovered == 0) | (
            (2 * n_uncovered < F.size(current["hits"]))
            & (other["containment"] > current["containment"])
        )
        return (
            (other["fit"] > current["fit"])
            & (other["license"] != current["license"])
            & is_covered
        )

    non_dominated = F.filter(
        "rivals",
        lambda current: ~F.exists(
            "rivals", lambda other: dominates(other, current).eqNullSafe(True)
        ),
    )
    return clusters.select(*DOCUMENT_KEY, F.inline(non_dominated))


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    settings: ScanSettings = ScanSettings(),
    *,
    broadcast_shingles: int = 10_000,
) -> DataFrame:
    """Match documents against ``templates`` (``license``, ``text``) and return one row per document and license found.

    Words are lowercased runs of letters and digits. Returns ``doc_id``, ``license`` and, for the best-matching
    template, ``containment``, ``n_shingles`` and ``first_word``, the zero-based word offset of its first best match.
    Licenses that tie on a span are all reported. Texts and templates that are null or shorter than one shingle match
    nothing. Texts are never truncated, duplicate rows are reported once, and empty input produces empty output.

    Templates with at most ``broadcast_shingles`` shingles in total are broadcast, so only candidates are shuffled.
    Above that limit, their shingles and bands are joined to those of the documents, with the same result.
    """
    templates = (
        create_template_df(documents.sparkSession) if templates is None else templates
    )
    templates = _with_shingles(
        templates.select("license", "text").distinct(), settings.shingle_words
    )
    templates = templates.filter(F.size("shingles") > 0).select(
        "license",
        F.xxhash64("license", "shingles").alias("template"),
        F.sort_array(F.array_distinct("shingles")).alias("wanted"),
        _chunk_shingles(F.col("shingles"), settings.window // 2 + 1).alias("pieces"),
    )
    min_chunk_size = F.min(
        F.array_min(F.transform("pieces", lambda chunk: F.size(chunk)))
    )
    n_shingles = F.sum(F.size(F.flatten("pieces")))
    templates, metrics = save_with_metrics(
        templates, "templates", shortest=min_chunk_size, n_shingles=n_shingles
    )
    n_bands = settings.n_bands(metrics["shortest"] or 1)
    use_broadcast = (metrics["n_shingles"] or 0) <= broadcast_shingles
    chunks = templates.select("template", F.explode("pieces").alias("window"))
    band_index = save(
        _with_lsh_bands(chunks, n_bands, settings.band_rows).distinct(),
        "template-bands",
    )

    def join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        return (
            df.join(F.broadcast(lookup), join_key)
            if use_broadcast
            else skew_join(df, lookup, join_key)
        )

    find_positions = (
        _find_positions_by_lookup if use_broadcast else _find_positions_by_join
    )
    doc_hits = find_positions(texts(documents), templates, settings.shingle_words)
    doc_hits = save(
        _build_candidate_windows(doc_hits, settings.window), "license-windows"
    )
    windows = doc_hits.select(*DOCUMENT_KEY, F.explode("windows").alias("window"))
    windows = windows.withColumn("window_hash", F.xxhash64("window"))
    distinct_windows = windows.select("window_hash", "window").distinct()
    distinct_windows = distinct_windows.repartition(
        shuffle_partition_count(documents.sparkSession), "window_hash"
    )
    collisions = (
        join_lookup(
            _with_lsh_bands(distinct_windows, n_bands, settings.band_rows),
            band_index,
            "band",
        )
        .drop("band")
        .distinct()
    )
    candidates = (
        skew_join(windows.drop("window"), collisions, "window_hash")
        .drop("window_hash")
        .distinct()
    )
    candidates = skew_join(
        candidates, doc_hits.drop("windows").distinct(), DOCUMENT_KEY, null_safe=True
    )

    matches = _select_best_matches(
        _find_matching_spans(
            join_lookup(candidates, templates.drop("pieces"), "template"), settings
        )
    )
    best_match = F.max(
        F.struct(
            "fit", "containment", "n_shingles", (-F.col("hits")[0]).alias("earliness")
        )
    )
    best_per_license = matches.groupBy(*DOCUMENT_KEY, "license").agg(
        best_match.alias("best")
    )
    return best_per_license.selectExpr(
        "doc_id",
        "license",
        "best.containment",
        "best.n_shingles",
        "-best.earliness AS first_word",
    )
