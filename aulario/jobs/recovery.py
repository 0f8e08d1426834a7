"""Recover records from redesigned teaching pages without writing new selectors.

A redesign changes tags and classes but keeps the labels. So every element's next sibling is a value
candidate, and the first element of each tag and class combination is a title candidate. Candidates
from all pages are grouped by signature (the tags and classes of the surrounding markup), and only
those with a trusted signature are accepted:

* a value signature is trusted if enough of its preceding siblings are known labels, unless it is
  site boilerplate, which repeats one label with a value that the earlier records did not have;
* a title signature is trusted if its texts overlap enough with the earlier titles of the same URLs.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aulario.extract import teaching
from aulario.extract.facts import current_pages, fact
from aulario.fields import FIELDS
from aulario.functions import dom
from aulario.functions.arrays import (
    constant_array,
    deduplicate_keep_last,
    let,
    pair,
    pairs_or_empty,
)
from aulario.functions.ids import teaching_id
from aulario.functions.labels import canonical, map_label_to_field
from aulario.functions.sections import expand_field_columns, best_field_values
from aulario.operators.joins import broadcast_join_if_small, disable_broadcast
from aulario.operators.project import with_columns_evaluated_once
from aulario.sources.captures import CaptureFiles, prefilter_captures_by_url
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import publish, quarantine
from aulario.sources.tables import read_captures

log = logging.getLogger(__name__)

MIN_LABEL_SHARE = 0.25
MIN_TITLE_OVERLAP = 1 / 3
_SIGNATURE_COLUMNS = ["tags", "classes", "is_title"]


def _make_candidate(
    element: Column, text: Column, label: Column | None = None
) -> Column:
    """Build a candidate struct with its text and signature. Omit ``label`` for a title candidate."""
    context_nodes = (
        dom.parent(element),
        *([] if label is None else [dom.previous(element)]),
        element,
    )
    return F.struct(
        F.concat_ws(">", *(node["tag"] for node in context_nodes)).alias("tags"),
        F.concat_ws(">", *(node["classes"] for node in context_nodes)).alias("classes"),
        F.lit(label is None).alias("is_title"),
        element["pos"].alias("pos"),
        F.lit(label).cast("string").alias("label"),
        text.alias("val"),
    )


def _line(element: Column) -> Column:
    """Return the element's text only if it is a single line, to avoid processing whole sections."""
    return F.when(dom.is_single_line(element), dom.text(element))


def _value_candidates() -> Column:
    def to_candidate(element: Column) -> Column:
        def build_with_label(label: Column) -> Column:
            return _make_candidate(
                element, F.when(label.isNotNull(), dom.text(element)), label
            )

        def keep_known_label(text: Column) -> Column:
            return F.when(map_label_to_field(canonical(text)).isNotNull(), text)

        return let(
            let(_line(dom.previous(element)), keep_known_label), build_with_label
        )

    return F.transform(
        dom.find_all(lambda element: element["previous"] >= 0), to_candidate
    )


def _title_candidates() -> Column:
    def get_first_element_per_selector(selectors: Column) -> Column:
        def is_first(selector: Column, index: Column) -> Column:
            return ~F.get(selectors, index - 1)["name"].eqNullSafe(selector["name"])

        return F.transform(
            F.filter(selectors, is_first), lambda selector: dom.at(selector["pos"])
        )

    def to_selector(element: Column) -> Column:
        name = F.concat(element["tag"], element["classes"])
        return F.struct(name.alias("name"), element["pos"].alias("pos"))

    def to_candidate(element: Column) -> Column:
        is_heading = element["tag"].rlike("^h[1-6]$")
        return _make_candidate(
            element, F.when(is_heading, dom.text(element)).otherwise(_line(element))
        )

    selectors = F.sort_array(F.transform("page.elements", to_selector))
    return F.transform(let(selectors, get_first_element_per_selector), to_candidate)


@fact()
def offers() -> Column:
    """Return a page's title and value candidates. Unknown labels give null ``label`` and ``val``."""
    titles = F.filter(_title_candidates(), lambda candidate: candidate["val"] != "")
    return F.concat(titles, _value_candidates())


@fact()
def unread_offers() -> Column:
    """Return the candidates (``offers``) of a page that yields no record; null for other pages."""
    return F.when(~teaching.is_usable.column(), offers.column())


def _find_regressed_pages(
    captures: DataFrame | CaptureFiles, recaptures: DataFrame
) -> DataFrame:
    """Find URLs that no longer yield a ``record``, with the candidates of the old and new pages."""
    new_pages = current_pages(recaptures, unread_offers).filter(
        "unread_offers IS NOT NULL"
    )
    unparsed_pages = materialize(
        new_pages.select("url", "page_id", "unread_offers"), "unread-pages"
    )
    old_pages = current_pages(
        prefilter_captures_by_url(captures, unparsed_pages.select("url")),
        teaching.record,
        offers,
    )
    old_records = old_pages.filter("record IS NOT NULL").select(
        "url", "record", "offers"
    )
    return materialize(
        unparsed_pages.join(disable_broadcast(old_records), "url"), "lost-pages"
    )


def _aggregate_signatures(pages: DataFrame) -> DataFrame:
    val = F.lower("val")
    title = F.lower("record.title")
    is_title = F.col("is_title")
    min_length, max_length = (
        func(F.length(val), F.length(title)) for func in (F.least, F.greatest)
    )
    overlap = F.when(
        title.contains(val) | val.contains(title), min_length / max_length
    ).otherwise(0)
    match_score = F.when(is_title, overlap).otherwise(
        F.isnotnull("label").cast("double")
    )
    field_index = (
        F.array_position(
            constant_array(FIELDS), map_label_to_field(canonical(F.col("label")))
        )
        - 1
    )
    matches_old_record = F.get("record.fields", field_index.cast("int")) == F.col("val")
    is_boilerplate = (
        (F.min(field_index) == F.max(field_index))
        & (F.count_distinct(F.md5("val")) < F.count("val"))
        & (2 * F.count_if(matches_old_record) < F.count("val"))
    )
    return (
        pages.select("record", F.inline(F.concat("offers", "unread_offers")))
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.sum(match_score).alias("merit"),
            is_boilerplate.alias("is_frame"),
        )
    )


def _select_trusted_signatures(pages: DataFrame) -> DataFrame:
    """Return the signatures whose candidates are accepted, with their ``score``.

    Each score is smoothed towards a prior, the mean score for the same tags, weighted as two
    candidates. A class used by a single page is therefore judged mostly by similar signatures.
    """
    signatures = materialize(_aggregate_signatures(pages), "shapes")
    prior_key = ["tags", "is_title"]
    priors = signatures.groupBy(*prior_key).agg(
        (F.sum("merit") / F.sum("n")).alias("usual")
    )
    min_score = F.when(F.col("is_title"), MIN_TITLE_OVERLAP).otherwise(MIN_LABEL_SHARE)
    return (
        broadcast_join_if_small(
            signatures.filter("is_frame IS NOT TRUE"), priors, prior_key, ["classes"]
        )
        .selectExpr(
            *_SIGNATURE_COLUMNS, "round((merit + 2 * usual) / (n + 2), 6) AS score"
        )
        .filter(F.col("score") >= min_score)
    )


def _extract_with_signatures(pages: DataFrame, signatures: DataFrame) -> DataFrame:
    candidates = pages.select("url", F.inline("unread_offers")).filter(
        "val IS NOT NULL"
    )
    is_title = F.col("is_title")
    title_rank = F.when(is_title, F.struct("score", -F.col("pos")))
    value_entry = F.when(
        ~is_title, F.struct("pos", pair(F.col("label"), F.col("val")).alias("pair"))
    )
    accepted = (
        broadcast_join_if_small(candidates, signatures, _SIGNATURE_COLUMNS, ["url"])
        .groupBy("url")
        .agg(
            F.max_by("val", title_rank).alias("title"),
            F.sort_array(F.collect_list(value_entry))["pair"].alias("pairs"),
        )
    )
    joined = pages.join(disable_broadcast(accepted), "url", "left")
    fields = best_field_values(deduplicate_keep_last(pairs_or_empty(F.col("pairs"))))
    previous_id = teaching_id(F.col("record.title")).alias("previous_id")
    return with_columns_evaluated_once(joined, fields=fields).select(
        F.col("url").alias("source_url"),
        "page_id",
        previous_id,
        "title",
        *expand_field_columns("fields"),
    )


def recover_records(
    captures: DataFrame | CaptureFiles, recaptures: DataFrame, output_dir: str
) -> DataFrame:
    """Recover the teachings in ``captures`` whose current page in ``recaptures`` yields no record.

    Returns one row for each, with the new ``page_id``, the ``previous_id`` of the teaching, and the
    title and fields extracted from the new page. Rows with at least one field are published as the
    next version of ``recovered_teachings``. The rest, such as loading screens, go to
    ``recovery_quarantine``.
    """
    pages = _find_regressed_pages(captures, recaptures)
    observation = Observation()
    has_field = F.coalesce(*FIELDS).isNotNull()
    metrics = F.count_if(has_field).alias("recovered"), F.count_if(~has_field).alias(
        "lost"
    )
    rows = materialize(
        _extract_with_signatures(pages, _select_trusted_signatures(pages)).observe(
            observation, *metrics
        ),
        "recovered",
    )
    publish(rows.filter(has_field), f"{output_dir}/recovered_teachings")
    unrecovered = rows.filter(~has_field).selectExpr(
        "source_url", "page_id", "'no_field' AS reason"
    )
    quarantine(unrecovered, f"{output_dir}/recovery_quarantine")
    log.info("%(recovered)d pages recovered, %(lost)d quarantined", observation.get)
    return rows


def redesign_record_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover teaching records from recrawled pages that the selectors no longer match."""
    output_dir = output_dir or create_scratch_folder(spark, "recovery")
    recaptures = read_captures(spark, data_dir, "recrawl_pages")
    return recover_records(
        CaptureFiles.of_crawl(spark, data_dir), recaptures, output_dir
    )
