"""Redaction of PII and the terms that could disclose it, running entirely in the JVM.

Regular expressions detect *protected entities*: email and IP addresses, card and phone numbers.
Masking these is not enough, since a rare name next to an address can still identify it. Following
Sánchez and Batet (2016), a term's *disclosure* of an entity is their pointwise mutual information
(PMI) in the corpus divided by the entity's information content: 1 if the term implies the entity,
0 if they are independent. In documents containing the entity, a term above the disclosure threshold
is generalised to its first letter, or removed if the generalised form also exceeds the threshold.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.columns import (
    TERM_PATTERN,
    count_while,
    let,
    find_matches,
    exclusive_scan,
    terms,
)
from trendlake.llm.corpus import (
    ROW_KEY,
    join_results,
    unique_column_name,
    join_totals,
    row_key,
    materialize,
    valid_utf8_text,
    expand_struct,
)
from trendlake.operators.tuning import broadcast_if_small

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 1
CONTEXT_WORDS = 10

_TERM_KIND = "term"
_REDACTION_MARKER = "[REMOVED]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.length(digits).between(12, 19) & (checksum % 10 == 0)


class _EntityKind(NamedTuple):
    name: str
    pattern: str
    normal_form: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers keep matching linear-time and avoid stack overflows,
# without changing what matches.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_ENTITY_PREFILTER = "[0-9@]"

_KINDS = (
    _EntityKind("email", _EMAIL, F.lower, lambda value: F.lit(True)),
    _EntityKind("ip", _IP, lambda value: value, _is_ip),
    _EntityKind("card", _CARD, _extract_digits, _is_card),
    _EntityKind(
        "phone", _PHONE, _extract_digits, lambda digits: F.length(digits).between(9, 15)
    ),
)
ENTITY_KINDS = tuple(kind.name for kind in _KINDS)


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    context_words: int | None = CONTEXT_WORDS,
) -> DataFrame:
    """Redact PII, adding or replacing the ``spans`` and ``sanitised_text`` columns.

    Each span has a ``kind`` (one of ``ENTITY_KINDS``, or ``term``), ``start`` and exclusive
    ``end`` offsets in code points, and a ``replacement``. Spans are sorted by start, then by kind.
    Entities of different kinds may overlap; terms contained in an entity are omitted.

    Documents without entities are unchanged, and null text becomes an empty string. Texts are
    scanned in full regardless of length. All rows are preserved, including those with null or
    duplicate IDs. See :func:`find_disclosing_terms` for the three thresholds.
    """
    joined_df, risks_col, result = _prepare_sanitisation(
        docs, max_disclosure, min_support, context_words
    )
    return expand_struct(joined_df, result).drop(risks_col)


def replace_in_texts(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    context_words: int | None = CONTEXT_WORDS,
) -> DataFrame:
    """Redact PII like :func:`sanitise`, but only overwrite ``text`` and preserve nulls."""
    joined_df, risks_col, result = _prepare_sanitisation(
        docs, max_disclosure, min_support, context_words
    )
    sanitised_text = F.when(F.col("text").isNotNull(), result["sanitised_text"])
    return joined_df.withColumn("text", sanitised_text).drop(risks_col)


def find_disclosing_terms(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    context_words: int | None = CONTEXT_WORDS,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose ``disclosure`` exceeds ``max_disclosure``.

    A pair co-occurs in any document containing both, at any distance, and must co-occur in at least
    ``min_support`` distinct texts. The default is 1 because most people are mentioned only once.
    A single text is not enough to distinguish a name from other rare words, so a pair found in only
    one text must be at most ``context_words`` words apart; pass ``None`` to disable this check.
    ``can_generalise`` is true if the term's first letter does not exceed the threshold.
    """
    mentions, _, risks = _compute_disclosures(
        docs, max_disclosure, min_support, context_words
    )
    cohort_entities = mentions.select("cohort", "entity").distinct()
    context_terms = mentions.select(
        "cohort", "entity", F.explode("context").alias("term")
    ).distinct()
    return (
        cohort_entities.join(risks.filter("at_any_distance"), "cohort")
        .unionByName(
            context_terms.join(
                risks.filter(~F.col("at_any_distance")), ["cohort", "term"]
            )
        )
        .select("entity", "term", "disclosure", "can_generalise")
    )


def _prepare_sanitisation(
    docs: DataFrame, max_disclosure: float, min_support: int, context_words: int | None
) -> tuple[DataFrame, str, Column]:
    """Join each document to its disclosing terms.

    Return the joined DataFrame, the name of the added column and the redaction expression.
    """
    _, co_occurrences, risks = _compute_disclosures(
        docs, max_disclosure, min_support, context_words
    )
    risks_by_doc = (
        co_occurrences.join(risks, ["cohort", "term"])
        .groupBy(*ROW_KEY, "term")
        .agg(F.bool_and("can_generalise").alias("can_generalise"))
        .groupBy(*ROW_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("term", "can_generalise"))
            ).alias("terms")
        )
    )
    risks_col = unique_column_name(docs, "risks")

    def redact(text: Column) -> Column:
        candidates = F.concat(
            _entity_spans(text), _term_spans(text, F.col(risks_col)["terms"])
        )
        return let(
            let(F.array_sort(candidates), _with_covered_offset),
            lambda spans: _apply_redactions(text, spans),
        )

    return (
        join_results(docs, broadcast_if_small(risks_by_doc), risks_col),
        risks_col,
        let(valid_utf8_text(), redact),
    )


def _extract_entities(
    text: Column, map_match: Callable[[int, _EntityKind, Column], Column]
) -> Column:
    """Return ``map_match(rank, kind, match)`` for each valid match; ``rank`` indexes ``_KINDS``."""

    def extract_kind(rank: int, kind: _EntityKind) -> Column:
        matches = find_matches(text, kind.pattern)
        valid_matches = F.filter(
            matches, lambda match: kind.is_valid(kind.normal_form(match["value"]))
        )
        return F.transform(valid_matches, lambda match: map_match(rank, kind, match))

    entities = F.concat(*(extract_kind(rank, kind) for rank, kind in enumerate(_KINDS)))
    return F.when(text.rlike(_ENTITY_PREFILTER), entities).otherwise(F.array())


def _generalise(term: Column) -> Column:
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


def _with_generalisations(distinct_terms: Column) -> Column:
    def append_generalisations(base_terms: Column) -> Column:
        return F.concat(
            base_terms, F.array_distinct(F.transform(base_terms, _generalise))
        )

    return let(distinct_terms, append_generalisations)


def _find_entity_documents(docs: DataFrame, context_words: int) -> DataFrame:
    """Return documents containing entities, with their terms and ``mentions``.

    Each mention includes its ``context``. A term is ``exposed`` if it occurs outside the entity
    spans, and ``enclosed`` otherwise.
    """

    def add_entity_key(rank: int, kind: _EntityKind, match: Column) -> Column:
        entity_key = F.concat(F.lit(f"{kind.name}:"), kind.normal_form(match["value"]))
        return match.withField("entity", entity_key)

    def add_word_ranges(matches: Column, words: Column) -> Column:
        def add_word_range(match: Column) -> Column:
            start_index = count_while(
                words, lambda word: word["start"] < match["start"]
            )
            end_index = count_while(words, lambda word: word["end"] <= match["end"])
            return match.withField("first", start_index).withField(
                "following", end_index
            )

        return F.transform(matches, add_word_range)

    def build_summary(matches: Column, doc_terms: Column) -> Column:
        def build_mention(match: Column) -> Column:
            num_preceding = F.least(match["first"], F.lit(context_words))
            left_context = F.slice(
                doc_terms, match["first"] - num_preceding + 1, num_preceding
            )
            right_context = F.slice(doc_terms, match["following"] + 1, context_words)
            context = F.concat(left_context, right_context).alias("context")
            return F.struct(
                match["entity"].alias("entity"), match["start"].alias("start"), context
            )

        def get_enclosed_positions(match: Column) -> Column:
            first = match["first"]
            last = match["following"] - 1
            return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

        def build_struct(exposed_terms: Column) -> Column:
            enclosed_terms = F.array_except(
                _with_generalisations(F.array_distinct(doc_terms)), exposed_terms
            )
            mentions = F.transform(matches, build_mention).alias("mentions")
            return F.struct(
                mentions,
                exposed_terms.alias("exposed"),
                enclosed_terms.alias("enclosed"),
            )

        positions = F.transform(doc_terms, lambda _, position: position)
        exposed_positions = F.array_except(
            positions, F.flatten(F.transform(matches, get_enclosed_positions))
        )
        exposed_terms = F.array_distinct(
            F.transform(exposed_positions, lambda position: doc_terms[position])
        )
        return let(_with_generalisations(exposed_terms), build_struct)

    def summarise_document(text: Column) -> Column:
        def summarise_matches(matches: Column) -> Column:
            return F.array(
                let(terms(text), lambda doc_terms: build_summary(matches, doc_terms))
            )

        def summarise_if_matched(matches: Column) -> Column:
            indexed_matches = let(
                find_matches(text, TERM_PATTERN),
                lambda words: add_word_ranges(matches, words),
            )
            return F.when(F.size(matches) > 0, let(indexed_matches, summarise_matches))

        return let(_extract_entities(text, add_entity_key), summarise_if_matched)

    return materialize(
        docs.select(*row_key(), F.inline(let(valid_utf8_text(), summarise_document)))
    )


def _aggregate_mentions(entity_docs: DataFrame, min_support: int) -> DataFrame:
    """Return one row per document and ``entity``, with ``copies``, ``context`` and entity totals.

    Entities that occur in the same documents have identical co-occurrence counts. They are grouped
    into a ``cohort`` and counted once, which avoids a cross product of entities and words in
    documents such as contact directories.
    """
    exploded_mentions = entity_docs.select(*ROW_KEY, F.inline("mentions"))
    context = _with_generalisations(
        F.array_distinct(F.flatten(F.collect_list("context")))
    )
    mentions = materialize(
        exploded_mentions.groupBy(*exploded_mentions.columns)
        .count()
        .groupBy(*ROW_KEY, "entity")
        .agg(F.max("count").alias("copies"), context.alias("context"))
    )
    cohort_hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), *ROW_KEY)).alias(salt) for salt in "ab"
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.struct(*cohort_hashes).alias("cohort"),
        F.sum("copies").alias("with_entity"),
        F.count_distinct("text_key").alias("texts"),
    )
    return join_totals(
        mentions, entity_stats.filter(F.col("texts") >= min_support), "entity"
    )


def _find_co_occurrences(
    docs: DataFrame,
    entity_docs: DataFrame,
    mentions: DataFrame,
    min_distant_support: int,
    max_doc_freq: Column,
) -> DataFrame:
    """Return one row per document, ``cohort`` and ``term``, with ``near`` and ``exposed`` flags.

    Terms whose document frequency exceeds the cohort's ``max_doc_freq`` are excluded.
    """
    doc_terms = _with_generalisations(F.array_distinct(terms(valid_utf8_text())))
    occurrences = docs.select(F.explode(doc_terms).alias("term"))
    doc_freqs = materialize(
        occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    )

    group_keys = [*ROW_KEY, "copies", "cohort", "with_entity"]
    context_terms = mentions.select(
        *group_keys, F.explode("context").alias("term"), F.lit(True).alias("near")
    )
    supported_cohorts = materialize(
        mentions.filter(F.col("texts") >= min_distant_support)
        .select(*group_keys)
        .distinct()
    )
    freq_limits = supported_cohorts.groupBy(*ROW_KEY).agg(
        F.max(max_doc_freq).alias("ceiling")
    )
    exploded_terms = F.posexplode(F.concat("exposed", "enclosed")).alias(
        "place", "term"
    )
    any_distance_terms = (
        entity_docs.join(freq_limits, ROW_KEY)
        .withColumn("n_exposed", F.size("exposed"))
        .select(*ROW_KEY, "ceiling", "n_exposed", exploded_terms)
        .join(doc_freqs, "term")
        .filter(F.col("with_term").between(min_distant_support, F.col("ceiling")))
        .withColumn("exposed", F.col("place") < F.col("n_exposed"))
        .join(supported_cohorts, ROW_KEY)
    )
    return materialize(
        context_terms.join(doc_freqs, "term")
        .unionByName(any_distance_terms, allowMissingColumns=True)
        .filter(F.col("with_term") <= max_doc_freq)
        .groupBy(*group_keys, "term", "with_term")
        .agg(*((F.count_if(flag) > 0).alias(flag) for flag in ("near", "exposed")))
    )


def _compute_disclosures(
    docs: DataFrame, max_disclosure: float, min_support: int, context_words: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return mentions, co-occurrences and the (``cohort``, ``term``) pairs above the threshold."""
    entity_docs = _find_entity_documents(docs, context_words or 0)
    mentions = _aggregate_mentions(entity_docs, min_support)
    min_distant_support = 1 if context_words is None else 2
    information_content = F.log(docs.count() / F.col("with_entity"))
    # A more frequent term cannot exceed the threshold, even if it is in all the entity's documents.
    max_doc_freq = (
        F.col("with_entity") * F.exp((1 - max_disclosure) * information_content) + 1
    )
    co_occurrences = _find_co_occurrences(
        docs, entity_docs, mentions, min_distant_support, max_doc_freq
    )

    text_count = F.count_distinct("text_key")
    pairs = co_occurrences.groupBy("cohort", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both"),
        text_count.alias("texts"),
        F.bool_or("near").alias("near"),
        (F.bool_or("exposed") & (text_count >= min_distant_support)).alias(
            "at_any_distance"
        ),
    )
    is_supported = (F.col("texts") >= min_support) & (
        F.col("near") | F.col("at_any_distance")
    )
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    scored_pairs = pairs.filter(is_supported).withColumn(
        "disclosure", F.try_divide(pmi, information_content)
    )
    disclosing_pairs = materialize(
        scored_pairs.filter(F.col("disclosure") > max_disclosure)
    )
    is_generalised = F.col("term").endswith("*")
    generalised_pairs = disclosing_pairs.filter(is_generalised).select(
        "cohort", "term", F.lit(True)
    )
    generalised_pairs = generalised_pairs.toDF("cohort", "general", "discloses")
    risks = (
        disclosing_pairs.filter(~is_generalised)
        .withColumn("general", _generalise(F.col("term")))
        .join(generalised_pairs, ["cohort", "general"], "left")
        .withColumn("can_generalise", F.col("discloses").isNull())
        .select("cohort", "term", "disclosure", "at_any_distance", "can_generalise")
    )
    return mentions, co_occurrences, risks


def _make_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _entity_spans(text: Column) -> Column:
    def match_to_span(rank: int, kind: _EntityKind, match: Column) -> Column:
        return _make_span(match, rank, kind.name, F.lit(f"[{kind.name.upper()}]"))

    return _extract_entities(text, match_to_span)


def _term_spans(text: Column, can_generalise_by_term: Column) -> Column:
    """Return a span for each occurrence of a term in the map, which is null for most documents."""

    def match_to_span(match: Column) -> Column:
        def build_span(can_generalise: Column) -> Column:
            replacement = F.when(can_generalise, _generalise(match["value"])).otherwise(
                _REDACTION_MARKER
            )
            return F.when(
                can_generalise.isNotNull(),
                _make_span(match, len(_KINDS), _TERM_KIND, replacement),
            )

        return let(
            F.try_element_at(can_generalise_by_term, F.lower(match["value"])),
            build_span,
        )

    spans = F.array_compact(
        F.transform(find_matches(text, TERM_PATTERN), match_to_span)
    )
    return F.when(can_generalise_by_term.isNotNull(), spans).otherwise(F.array())


def _with_covered_offset(spans: Column) -> Column:
    """Add ``covered``, the maximum end offset of all preceding spans, to each sorted span."""
    covered_offsets = exclusive_scan(spans["end"], lambda a, b: F.greatest(a, b))
    return F.zip_with(
        spans, covered_offsets, lambda span, end: span.withField("covered", end)
    )


def _apply_redactions(text: Column, spans: Column) -> Column:
    def extends_coverage(span: Column) -> Column:
        return span["end"] > span["covered"]

    def select_output_fields(span: Column) -> Column:
        fields = ("kind", "start", "end", "replacement")
        return F.struct(*(span[name].alias(name) for name in fields))

    def replace_spans(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Decoding strips one byte-order mark, so prepend one to preserve any in the text.
            chunk = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), chunk), "UTF-32")

        def render_segment(span: Column) -> Column:
            return F.concat(
                decode_slice(span["covered"], span["start"]), span["replacement"]
            )

        redacted_prefix = F.array_join(
            F.transform(F.filter(spans, extends_coverage), render_segment), ""
        )
        return F.concat(
            redacted_prefix, decode_slice(F.array_max(spans["end"]), F.length(text))
        )

    output_spans = F.filter(
        spans, lambda span: (span["kind"] != _TERM_KIND) | extends_coverage(span)
    )
    # UTF-32 allows constant-time indexing, whereas UTF-8 needs a scan from the start for each slice.
    sanitised = F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), replace_spans)
    ).otherwise(text)
    return F.struct(
        F.transform(output_spans, select_output_fields).alias("spans"),
        sanitised.alias("sanitised_text"),
    )
