"""PII detection and redaction using only DataFrame operations.

Regular expressions detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Redacting an entity is not enough when a correlated term can re-identify it, as a rare surname can for an address.
Each term is therefore scored for disclosure risk over the corpus: the pointwise mutual information (PMI) of term
and entity, normalised by the entity's information content (Sánchez and Batet, "C-sanitized", 2016). A term at or
above the threshold is replaced by its generalisation, or redacted if that also reaches the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.columns import with_column_computed_once, let
from opsgauge.llm.documents import document_key, text_or_empty, join_document_results
from opsgauge.llm.spans import find_matches, replace_spans, with_excerpts
from opsgauge.operators.groups import tiled_join, join_group_aggregates
from opsgauge.session import materialize

TERM = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Terms never contain this character, so it distinguishes a generalised class from a term with the same spelling.
_CLASS_PREFIX = ":"
_PREFILTER_BUCKETS = 2**22


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, weight_digit),
        F.lit(0),
        lambda acc, digit: acc + digit,
    )
    return F.length(_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


@dataclass(frozen=True)
class EntityType:
    """A type of PII entity. ``identity`` normalises different spellings of an entity to one canonical value."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds avoid quadratic time and stack overflows on long runs. Matches are unaffected.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    EntityType(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        F.lower,
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _digits),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _digits),
)
# Every entity contains one of these characters, so texts without any can skip entity matching.
_ENTITY_PREFILTER_PATTERN = "[0-9@]"


def first_half(term: Column) -> Column:
    """Truncate a term to its first half and append an asterisk, e.g. 94105 becomes 94*."""
    return F.concat(F.left(term, F.floor(F.length(term) / 2).cast("int")), F.lit("*"))


@dataclass(frozen=True)
class Sanitiser:
    """Sanitisation settings. A term and an entity co-occur when one document contains both, at any distance.

    ``threshold`` is the fraction of an entity's information content that a term must not disclose. ``min_support`` is
    the number of differently worded texts that must contain the term outside the entity, so duplicates of a text add
    no support. ``generalise`` maps a lowercase term to a broader class, such as its parent in a taxonomy.
    """

    threshold: float = 0.95
    min_support: int = 2
    generalise: Callable[[Column], Column] = first_half


def entity_spans(text: Column) -> Column:
    """Return valid ``ENTITY_TYPES`` matches (``start``, ``end``, ``kind``, ``entity``), sorted by start, then type."""

    def find_spans(type_index: int, entity_type: EntityType) -> Column:
        def to_span(match: Column) -> Column:
            entity = F.concat(
                F.lit(f"{entity_type.name}:"), entity_type.identity(match["value"])
            )
            return _build_span(
                match, type_index, entity_type.name, entity.alias("entity")
            )

        valid_matches = F.filter(
            find_matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        return F.transform(valid_matches, to_span)

    spans = F.sort_array(
        F.concat(
            *(find_spans(i, entity_type) for i, entity_type in enumerate(ENTITY_TYPES))
        )
    )
    return F.when(text.rlike(_ENTITY_PREFILTER_PATTERN), spans).otherwise(F.array())


def disclosing_terms(docs: DataFrame, sanitiser: Sanitiser = Sanitiser()) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its maximum ``disclosure`` score and its ``replacement``.

    Probabilities are fractions of all documents. Disclosure is 1 when the term never occurs without the entity and 0
    when they are independent. Every row counts towards the term, entity and co-occurrence frequencies. Texts are
    deduplicated only for ``min_support``.
    """
    total_docs = docs.count()
    docs_with_entities = materialize(_docs_with_entities(docs))
    mentions = materialize(
        _supported_mentions(docs_with_entities, total_docs, sanitiser)
    )
    labels = materialize(_rare_labels(docs, docs_with_entities, mentions, sanitiser))

    pairs = tiled_join(mentions, labels, ["row"]).filter("label_docs <= max_label_docs")
    supporting_text_hash = F.when(
        F.col("is_outside") | ~F.array_contains("own", F.col("label")), F.col("wording")
    )
    counts = F.count("*").alias("together"), F.count_distinct(
        supporting_text_hash
    ).alias("support")
    cooccurrences = pairs.groupBy("entity", "entity_docs", "label", "label_docs").agg(
        *counts
    )
    supported = cooccurrences.filter(F.col("support") >= sanitiser.min_support)
    information_content = F.log(total_docs / F.col("entity_docs"))
    pmi = information_content + F.log(F.col("together") / F.col("label_docs"))
    max_disclosure = supported.groupBy("label").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )
    disclosing_labels = materialize(
        max_disclosure.filter(F.col("disclosure") >= sanitiser.threshold)
    )

    generalised = sanitiser.generalise(F.col("term"))
    unsafe_labels = disclosing_labels.select(F.col("label").alias("unsafe"))
    terms = disclosing_labels.filter(
        ~F.col("label").startswith(_CLASS_PREFIX)
    ).withColumnRenamed("label", "term")
    terms = terms.join(
        unsafe_labels, _class_label(generalised) == F.col("unsafe"), "left"
    )
    replacement = F.coalesce(
        F.when(F.col("unsafe").isNull(), generalised), F.lit(REDACTION_PLACEHOLDER)
    )
    return materialize(
        terms.select("term", "disclosure", replacement.alias("replacement"))
    )


def sanitise(docs: DataFrame, sanitiser: Sanitiser = Sanitiser()) -> DataFrame:
    """Add ``spans``, the entities and ``disclosing_terms`` in each ``text``, and the redacted ``clean_text``.

    A span has ``start``, ``end``, ``kind`` and ``replacement``. Spans of different types may overlap; those with the
    same start follow ``ENTITY_TYPES`` order, with terms last. Terms that overlap an entity are omitted.

    All input rows and other columns are preserved; existing ``spans`` and ``clean_text`` columns are overwritten. Null
    and empty texts have no spans and are unchanged. Ids may be null or duplicated. Empty input returns no rows.
    """
    terms = disclosing_terms(docs, sanitiser)
    bucket = F.pmod(F.xxhash64("term"), F.lit(_PREFILTER_BUCKETS)).alias("slot")
    # The broadcast prefilter is bounded in size and drops nearly all words before the exact join's shuffle.
    prefilter = F.broadcast(terms.select(bucket).distinct())
    keyed_docs = with_column_computed_once(
        docs.select("doc_id", "text"), "doc", document_key()
    )
    doc_terms = keyed_docs.select(
        "doc", F.explode(_distinct_terms(F.col("text"))).alias("term")
    )
    matched_terms = (
        doc_terms.select("*", bucket)
        .join(prefilter, "slot", "left_semi")
        .join(terms, "term")
    )
    replacements = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    doc_replacements = matched_terms.groupBy("doc").agg(replacements.alias("terms"))

    annotated = join_document_results(
        docs,
        document_key(),
        materialize(doc_replacements),
        lambda result: {"spans": result["terms"]},
    )
    annotated = with_column_computed_once(
        annotated, "spans", _all_spans(text_or_empty(), F.col("spans"))
    )
    return annotated.withColumn(
        "clean_text", replace_spans(F.col("text"), F.col("spans"))
    )


def _build_span(
    match: Column, type_index: int, kind: str, extra_field: Column
) -> Column:
    """Build a span struct that sorts by start offset, then by type index."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return F.struct(
        start,
        F.lit(type_index).alias("place"),
        end,
        F.lit(kind).alias("kind"),
        extra_field,
    )


def _extract_terms(text: Column) -> Column:
    """Extract all terms, lowercased and in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased terms."""
    return F.array_distinct(_extract_terms(text))


def _class_label(generalised: Column) -> Column:
    return F.concat_ws("", F.lit(_CLASS_PREFIX), generalised)


def _terms_and_classes(terms: Column, sanitiser: Sanitiser) -> Column:
    """Return the distinct terms and their generalised classes. Both are counted and scored the same way."""

    def add_classes(base_terms: Column) -> Column:
        return F.array_union(
            base_terms,
            F.transform(
                base_terms, lambda term: _class_label(sanitiser.generalise(term))
            ),
        )

    return let(terms, add_classes)


def _docs_with_entities(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with entity ``mentions``, its ``wording`` hash, and terms ``outside`` or only ``inside`` them."""

    def extract_mentions(excerpt: Callable[[Column, Column], Column]) -> Column:
        def to_mention(span: Column) -> Column:
            return F.struct(
                span["entity"].alias("entity"),
                excerpt(span["start"], span["end"]).alias("spelling"),
            )

        return F.transform("spans", to_mention)

    matched_docs = with_column_computed_once(
        docs.select("text"), "spans", entity_spans(F.col("text"))
    ).filter(F.size("spans") > 0)
    masked_text = replace_spans(
        F.col("text"),
        F.transform("spans", lambda span: span.withField("replacement", F.lit(" "))),
    )
    matched_docs = with_column_computed_once(
        matched_docs, "terms", _extract_terms(F.col("text"))
    )
    matched_docs = with_column_computed_once(
        matched_docs, "outside", F.array_intersect("terms", _extract_terms(masked_text))
    )
    return matched_docs.select(
        F.monotonically_increasing_id().alias("row"),
        with_excerpts(F.col("text"), extract_mentions).alias("mentions"),
        F.xxhash64("terms").alias("wording"),
        "outside",
        F.array_except("terms", "outside").alias("inside"),
    )


def _supported_mentions(
    docs_with_entities: DataFrame, total_docs: int, sanitiser: Sanitiser
) -> DataFrame:
    """Return each ``row`` and ``entity`` with its ``own`` labels, for entities in at least ``min_support`` distinct texts.

    A label in more than ``max_label_docs`` documents cannot reach the threshold, even if all ``entity_docs`` contain it.
    """
    own_labels = _terms_and_classes(
        _distinct_terms(F.concat_ws(" ", F.collect_set("spelling"))), sanitiser
    ).alias("own")
    mentions = (
        docs_with_entities.select("row", "wording", F.inline("mentions"))
        .groupBy("row", "wording", "entity")
        .agg(own_labels)
    )
    counts = F.count("*").alias("entity_docs"), F.count_distinct("wording").alias(
        "wordings"
    )
    with_counts = join_group_aggregates(
        mentions, mentions.groupBy("entity").agg(*counts), "entity"
    )
    max_label_docs = F.ceil(
        F.col("entity_docs")
        * F.pow(total_docs / F.col("entity_docs"), 1 - sanitiser.threshold)
    )
    return with_counts.filter(F.col("wordings") >= sanitiser.min_support).withColumn(
        "max_label_docs", max_label_docs
    )


def _rare_labels(
    docs: DataFrame,
    docs_with_entities: DataFrame,
    mentions: DataFrame,
    sanitiser: Sanitiser,
) -> DataFrame:
    """Return each ``row`` and ``label`` where ``label_docs`` is low enough to disclose one of the row's entities."""
    doc_labels = docs.select(
        F.explode(_terms_and_classes(_distinct_terms(F.col("text")), sanitiser)).alias(
            "label"
        )
    )
    vocabulary = doc_labels.groupBy("label").agg(F.count("*").alias("label_docs"))
    vocabulary = materialize(
        vocabulary.filter(F.col("label_docs") >= sanitiser.min_support)
    )

    bounds = mentions.groupBy("row").agg(F.max("max_label_docs").alias("bound"))
    rows = with_column_computed_once(
        docs_with_entities.join(bounds, "row"),
        "outside",
        _terms_and_classes(F.col("outside"), sanitiser),
    )
    inside_labels = F.array_except(
        _terms_and_classes(F.col("inside"), sanitiser), "outside"
    )
    label_groups = F.explode(
        F.create_map(F.lit(True), "outside", F.lit(False), inside_labels)
    ).alias("is_outside", "labels")
    labels = rows.select("row", "bound", label_groups).select(
        "row", "bound", "is_outside", F.explode("labels").alias("label")
    )
    return (
        join_group_aggregates(labels, vocabulary, "label")
        .filter("label_docs <= bound")
        .drop("bound")
    )


def _all_spans(text: Column, replacements: Column) -> Column:
    def add_entity_placeholder(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return span.withField("replacement", placeholder).dropFields("entity")

    def to_term_span(match: Column) -> Column:
        replacement = F.try_element_at(replacements, F.lower(match["value"]))
        return _build_span(
            match, len(ENTITY_TYPES), TERM, replacement.alias("replacement")
        )

    def add_term_spans(entities: Column) -> Column:
        def should_replace(term: Column) -> Column:
            overlaps_entity = F.exists(
                entities,
                lambda span: (span["start"] < term["end"])
                & (term["start"] < span["end"]),
            )
            return term["replacement"].isNotNull() & ~overlaps_entity

        terms = F.filter(
            F.transform(find_matches(text, _TERM_PATTERN), to_term_span), should_replace
        )
        return F.when(replacements.isNull(), entities).otherwise(
            F.sort_array(F.concat(entities, terms))
        )

    spans = let(F.transform(entity_spans(text), add_entity_placeholder), add_term_spans)
    return F.transform(spans, lambda span: span.dropFields("place"))
