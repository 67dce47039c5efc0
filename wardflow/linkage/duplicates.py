"""Find probable duplicate patient ids for manual review.

Patients are blocked by name similarity: names within one edit, at the same site or across sites,
and within one attendance also names within two edits or sharing a word. Each pair in a block is
compared on its two observations closest in time, so neither a third patient nor an earlier visit
masks a match. Scores decrease with block size and name frequency, which bounds the work: blocks and
pairs whose best possible score is below the threshold are pruned before any observations are
compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    product,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardflow.functions.clock import minutes_between
from wardflow.functions.keys import is_blank, is_null_placeholder
from wardflow.functions.names import (
    capped_edit_distance,
    extract_forename_and_surname,
    simplified,
    spelling_keys,
)
from wardflow.operators.joins import semi_join, lookup_join, materialized_lookup_join
from wardflow.operators.latest import get_latest_by_key
from wardflow.operators.ordered import lag, materialize_ordered_groups
from wardflow.operators.screen import candidates
from wardflow.operators.skew import measure_grouping
from wardflow.schema import MISSING_VALUE_TEXTS
from wardflow.storage.scratch import materialize

# Match weights, as log-odds that two ids belong to the same person.
_BLOCK_WEIGHTS = {"same_attendance": 5.0, "same_site": 1.5, "name_only": 0.5}
_WEIGHT_PER_EDIT = -1.25
_WEIGHT_IF_SEEN_TOGETHER = 1.5
_SEEN_TOGETHER_MINS = 2 * 24 * 60
# Name frequency penalties, per unrelated person expected to have the same or a similar name.
_PENALTY_PER_SAME_NAME = 100
_PENALTY_PER_SIMILAR_NAME = 1000
# Edit distance cap: all names further apart than this are treated as equally different.
_MAX_EDITS = 6
_KEYS_PER_NAME = 30


def find_probable_duplicates(
    staged: DataFrame, clusters: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return id pairs from different ``clusters``, with the evidence and a ``score`` in [0, 1]."""
    observations = _get_first_observations(staged, clusters)
    name_stats = _names(observations)
    pairs = _closest_sightings(
        _with_candidate_pairs(
            _assign_blocks(observations, name_stats, min_score), min_score
        )
    )
    scored = pairs.withColumn("score", _score(col("namesakes")))
    matches = scored.where(col("score") >= min_score)
    return get_latest_by_key(matches, ["cluster_a", "cluster_b"], ["score"]).drop(
        "cluster_a", "cluster_b"
    )


def _with_candidate_pairs(members: DataFrame, min_score: float) -> DataFrame:
    """Return one row per observation and cross-cluster name ``pair`` that can reach ``min_score``.

    If a pair shares several blocks in one ``place``, ``candidates`` comes from the smallest block.
    """
    block_keys = ["evidence", "block"]
    block_stats = members.groupBy(block_keys).agg(
        (count_distinct("cluster_id") - 1).alias("candidates"),
        F.min("namesakes").alias("namesakes"),
        F.min("least_edits").alias("name_edits"),
    )
    viable_blocks = _prune_by_max_score(
        block_stats.where(col("candidates") > 0), min_score
    )
    viable_blocks = materialize(viable_blocks.select(*block_keys, "candidates"))
    viable_members = materialize(
        candidates(members, viable_blocks.select(block_keys)).join(
            viable_blocks, block_keys
        )
    )

    member_key = struct("person.cluster_id", "person.patient_name")
    partners = viable_members.select(
        *block_keys,
        member_key.alias("partner"),
        col("person.name").alias("partner_name"),
        col("namesakes").alias("partner_namesakes"),
    ).distinct()
    pairs = (
        viable_members.join(partners, block_keys)
        .where(col("cluster_id") != col("partner.cluster_id"))
        .withColumn("namesakes", least("namesakes", "partner_namesakes"))
    )
    edits = capped_edit_distance(col("person.name"), col("partner_name"), _MAX_EDITS)
    return (
        _prune_by_max_score(pairs.withColumn("name_edits", edits), min_score)
        .groupBy(
            "evidence",
            "place",
            sort_array(array(member_key, "partner")).alias("pair"),
            "person",
        )
        .agg(
            F.min("candidates").alias("candidates"),
            F.min("namesakes").alias("namesakes"),
        )
    )


def _prune_by_max_score(df: DataFrame, min_score: float) -> DataFrame:
    """Keep rows whose best possible score, assuming no time gap, reaches ``min_score``."""
    best_case = df.withColumn("mins_apart", lit(0))
    return best_case.where(_score(col("namesakes")) >= min_score).drop("mins_apart")


def _closest_sightings(partnered: DataFrame) -> DataFrame:
    """Return each pair's two observations closest in time, the earlier first.

    They are always adjacent in time order, so only consecutive rows need comparing.
    """
    pair_keys = ["evidence", "place", "pair"]
    current = col("person")
    previous = col("other")
    timelines = (
        materialize_ordered_groups(partnered, pair_keys, ["person"])
        .scan(other=lag("person"))
        .rows()
    )
    cross_cluster = timelines.where(current["cluster_id"] != previous["cluster_id"])
    mins_apart = minutes_between(previous["seen_ts"], current["seen_ts"])
    return get_latest_by_key(
        cross_cluster.withColumn("closeness", -mins_apart), pair_keys, ["closeness"]
    ).select(
        least(current["cluster_id"], previous["cluster_id"]).alias("cluster_a"),
        greatest(current["cluster_id"], previous["cluster_id"]).alias("cluster_b"),
        previous["patient_id"].alias("patient_id"),
        current["patient_id"].alias("duplicate_id"),
        previous["patient_name"].alias("patient_name"),
        current["patient_name"].alias("duplicate_name"),
        "evidence",
        capped_edit_distance(current["name"], previous["name"], _MAX_EDITS).alias(
            "name_edits"
        ),
        mins_apart.alias("mins_apart"),
        "candidates",
        "namesakes",
    )


def _names(observations: DataFrame) -> DataFrame:
    """Estimate how many other people have each name (``namesakes``), assuming independent parts."""
    person_count = approx_count_distinct("cluster_id")
    population = observations.agg(person_count).first()[0]
    parts = observations.withColumn(
        "part", explode(extract_forename_and_surname("patient_name"))
    )
    part_freqs = parts.groupBy("part").agg(
        try_divide(person_count - 1, lit(population)).alias("share")
    )

    names = observations.select("patient_name").distinct()
    name_parts = names.withColumn(
        "part", explode(extract_forename_and_surname("patient_name"))
    )
    return materialize(
        materialized_lookup_join(name_parts, materialize(part_freqs), ["part"])
        .groupBy("patient_name")
        .agg((product("share") * population).alias("namesakes"))
        .withColumn("name", simplified(col("patient_name")))
    )


def _score(name_freq: Column) -> Column:
    evidence = col("evidence")
    edits = col("name_edits")
    weights = create_map(*(lit(x) for item in _BLOCK_WEIGHTS.items() for x in item))
    penalty = name_freq * when(edits == 0, _PENALTY_PER_SAME_NAME).otherwise(
        _PENALTY_PER_SIMILAR_NAME
    )
    log_odds = (
        weights[evidence]
        + _WEIGHT_PER_EDIT * edits
        + when(
            col("mins_apart") <= _SEEN_TOGETHER_MINS, _WEIGHT_IF_SEEN_TOGETHER
        ).otherwise(0.0)
        # The larger the block, the weaker the evidence for any single match in it.
        - log("candidates")
        - when(evidence == "same_attendance", 0.0).otherwise(log1p(penalty))
    )
    return 1 / (1 + exp(-log_odds))


def _get_first_observations(staged: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the first event time per patient id, name, attendance and site, with its cluster."""
    name = col("patient_name")
    is_name_missing = name.isin([text.lower() for text in MISSING_VALUE_TEXTS])
    named_events = staged.dropna(subset="event_ts").where(~is_name_missing)
    observations = named_events.groupBy(
        col("patient_key").alias("patient_id"), name, "attendance_id", "source_system"
    ).agg(F.min("event_ts").alias("seen_ts"))
    clustered = materialized_lookup_join(
        observations, clusters.select("patient_id", "cluster_id"), ["patient_id"]
    )
    normalized = clustered.dropna(subset="cluster_id").withColumn(
        "name", simplified(name)
    )
    return materialize(normalized).where(col("name") != "")


def _assign_blocks(
    observations: DataFrame, name_stats: DataFrame, min_score: float
) -> DataFrame:
    """Return one row per block and observation, with the block's site or attendance as ``place``.

    ``least_edits`` is a lower bound on the edit distance of pairs that share no smaller block.
    """
    keyed = observations.withColumn("name_id", xxhash64("name"))
    attendance_id = col("attendance_id")
    has_attendance_id = ~is_blank(attendance_id) & ~is_null_placeholder(attendance_id)
    shared_attendances = _shared(keyed.where(has_attendance_id), "attendance_id")
    exact_name_groups = _shared(keyed, "name_id").withColumn("family", col("name_id"))
    name_groups = exact_name_groups.unionByName(
        _group_similar_names(name_stats, min_score)
    )

    def lookup_observations(keys: DataFrame) -> DataFrame:
        matched = materialize(semi_join(candidates(keyed, keys), keys))
        name_freqs = candidates(name_stats, matched.select("patient_name")).drop("name")
        person = struct("seen_ts", "cluster_id", "patient_id", "patient_name", "name")
        enriched = lookup_join(
            matched, name_freqs, measure_grouping(matched, ["patient_name"])
        )
        return enriched.withColumn("person", person)

    group_members = lookup_observations(name_groups.select("name_id")).join(
        name_groups, "name_id"
    )
    attendance_blocks = materialize(
        _assign_attendance_blocks(lookup_observations(shared_attendances))
    )
    return _assign_name_blocks(group_members).unionByName(attendance_blocks)


def _assign_name_blocks(group_members: DataFrame) -> DataFrame:
    group_id = col("family")
    blocking_keys = {
        "same_site": when(
            isnotnull("source_system"), xxhash64(group_id, "source_system")
        ),
        "name_only": group_id,
    }
    passthrough_cols = [
        "cluster_id",
        "person",
        "namesakes",
        "least_edits",
        "source_system",
    ]
    members = group_members.withColumn(
        "least_edits", (group_id != col("name_id")).cast("int")
    )
    return (
        materialize(members.select(*passthrough_cols, group_id))
        .withColumns(blocking_keys)
        .unpivot(passthrough_cols, list(blocking_keys), "evidence", "block")
        .dropna(subset="block")
        .withColumn("place", when(col("evidence") == "same_site", col("source_system")))
        .drop("source_system")
    )


def _assign_attendance_blocks(observations: DataFrame) -> DataFrame:
    attendance_id = col("attendance_id")
    word_hashes = transform(
        extract_forename_and_surname("patient_name"), lambda w: xxhash64(simplified(w))
    )
    blocking_keys = concat(spelling_keys(col("name"), two_slips=True), word_hashes)
    return observations.withColumn("key", explode_outer(blocking_keys)).select(
        "cluster_id",
        "person",
        "namesakes",
        lit(0).alias("least_edits"),
        lit("same_attendance").alias("evidence"),
        xxhash64(attendance_id, "key").alias("block"),
        attendance_id.alias("place"),
    )


def _shared(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one cluster, usually only a few."""
    cluster_hash = xxhash64("cluster_id")
    flagged = df.groupBy(key).agg(
        (F.min(cluster_hash) != F.max(cluster_hash)).alias("is_shared")
    )
    return materialize(flagged.where("is_shared").select(key))


def _group_similar_names(name_stats: DataFrame, min_score: float) -> DataFrame:
    """Map each ``name_id`` to its groups (``family``) of names that share a spelling key.

    Two different names can reach ``min_score`` only if one is rare, so groups with no rare name
    are dropped.
    """
    name_freqs = name_stats.groupBy("name").agg(F.min("namesakes").alias("namesakes"))
    exploded = materialize(name_freqs).select(
        xxhash64("name").alias("name_id"),
        "namesakes",
        explode_outer(spelling_keys(col("name"))).alias("key"),
    )
    best_case = {
        "evidence": "same_site",
        "name_edits": 1,
        "candidates": 1,
        "mins_apart": 0,
    }
    name_keys = exploded.withColumns(
        {name: lit(value) for name, value in best_case.items()}
    ).select("name_id", "key", (_score(col("namesakes")) >= min_score).alias("is_rare"))
    # Each name appears once per key, regardless of how many people have it.
    key_window = Window.partitionBy("key")
    candidate_keys = candidates(
        name_keys, name_keys.where("is_rare").select("key"), _KEYS_PER_NAME
    )
    name_groups = candidate_keys.select(
        "name_id",
        bit_xor("name_id").over(key_window).alias("family"),
        ((count("*").over(key_window) > 1) & F.max("is_rare").over(key_window)).alias(
            "matters"
        ),
    )
    return materialize(name_groups.where("matters").drop("matters").distinct())
