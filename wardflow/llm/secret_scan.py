"""Finding credentials, and telling live-looking ones from examples, with built-in functions only.

A pattern can't tell a leaked key from the one in a tutorial, but the corpus can: an example is
copied by many unrelated owners, whereas a real key stays with one, however many of their
repositories hold it. Candidates are therefore hashed and counted by distinct repositories and
owners. Only the hash of a value is ever shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wardflow.llm.corpus import select_id_and_text, row_key
from wardflow.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``value_group`` is long enough.

    Matches of a ``base`` rule are always reported, those of the others only if they look live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    base: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    # Prefixes that code hosts, chat, payment and cloud services give their tokens.
    Rule(
        "vendor",
        r"(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    Rule("bearer", r"Bearer +([\w.~+/-]{16,}=*)", value_group=1),
    Rule("url", r"://[^\s:/@]+:([^\s:/@]{6,})@", value_group=1),
    Rule("opaque", r"(?<!\w)(?=\w{32})(?=\w*[0-9])(?=\w*[a-z])(?=\w*[A-Z])\w+"),
)

# What people write in place of a real value.
_PLACEHOLDERS = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    copied_owners: int = 3,
    copied_repositories: int = 20,
) -> DataFrame:
    """One row per finding, with how widely its value is held and a ``verdict``.

    ``owner`` and ``repository`` name columns; null counts as one owner or repository. The verdict
    is ``copied`` for a value that ``copied_owners`` hold, or several owners in
    ``copied_repositories``; else ``placeholder`` if it doesn't look real; else ``live``.

    ``start`` and ``end`` enclose the whole match in code points from 0, end exclusive. The other
    columns are ``doc_id``, ``row_key``, ``kind``, ``rule`` (its place in ``RULES``), ``base``,
    ``value_sha256``, ``n_owners`` and ``n_repositories``. Rows with a null or repeated id are
    scanned like any other, and rows of equal id and text report their findings once.
    Long texts are taken whole, other columns are ignored, and an empty table gives no rows.
    """
    holder = struct(col(owner).alias("owner"), col(repository).alias("repository"))
    candidates = materialize(
        _extract_candidates(select_id_and_text(docs, row_key(), holder.alias("holder")))
    )
    ownership = materialize(
        candidates.select("value_sha256", "holder.*")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    owners = col("n_owners")
    repositories = col("n_repositories")
    copied = (owners >= copied_owners) | (
        (owners > 1) & (repositories >= copied_repositories)
    )
    verdict = (
        when(copied, "copied").when(col("plausible"), "live").otherwise("placeholder")
    )
    return (
        candidates.drop("holder")
        .distinct()
        .join(ownership, "value_sha256")
        .withColumn("verdict", verdict)
        .where(col("base") | (col("verdict") == "live"))
        .drop("plausible")
    )


def secrets_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` and its ``findings``, ordered by start and rule; often none."""
    finding = struct("start", "rule", "end", "kind", "base", "verdict")
    lists = findings.groupBy("row_key").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    rows = select_id_and_text(docs, row_key()).join(lists, "row_key", "left")
    return rows.select("doc_id", coalesce("findings", array()).alias("findings"))


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """No function tells where every match lies, so add up the matches and the gaps before them."""
    row = ["doc_id", "row_key", "holder"]
    matches = [regexp_extract_all("text", lit(rule.pattern), 0) for rule in RULES]
    described = [
        _build_match_structs(rule, number) for number, rule in enumerate(RULES)
    ]
    found = (
        texts.withColumn("matches", array(*matches))
        .select(*row, inline(concat(*described)))
        .distinct()
    )
    so_far = Window.partitionBy(*row, "rule").orderBy("number")
    return (
        found.withColumn("end", F.sum(col("gap") + col("length")).over(so_far))
        .withColumn("start", col("end") - col("length"))
        .where("long_enough")
        .select(
            *row, "kind", "rule", "base", "start", "end", "value_sha256", "plausible"
        )
    )


def _build_match_structs(rule: Rule, rule_number: int) -> Column:
    """An array with a struct for each of the rule's matches."""

    def describe(pair: Column, number: Column) -> Column:
        value = regexp_extract(pair["match"], rule.pattern, rule.value_group)
        varied = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule_number).alias("rule"),
            lit(rule.base).alias("base"),
            number.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (length(value) >= rule.min_length).alias("long_enough"),
            sha2(value, 256).alias("value_sha256"),
            (varied & ~value.rlike(_PLACEHOLDERS)).alias("plausible"),
        )

    matches = col("matches")[rule_number]
    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    pairs = zip_with(
        matches, gaps, lambda a, b: struct(a.alias("match"), b.alias("gap"))
    )
    return when(size(matches) > 0, transform(pairs, describe)).otherwise(array())
