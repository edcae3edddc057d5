"""Secrets in documents, found through a trigram index.

Every rule's regular expression is turned into a Boolean query over three-letter
strings that any match must contain. An inverted index of those trigrams names the
documents that satisfy a query, and only they are searched for the rule. A rule
without such trigrams is searched for in every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.llm.storage import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``shortest`` characters don't count.

    Rules with ``encloses`` are masked first, as other rules may match a part of their secrets.
    """
    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0
    encloses: bool = False


# Between the lines of a key: white space, quotation marks, and line breaks written as \n in source code.
_BREAK = r"(?:[\s>\"',]|\\+[nr])++"
# A key goes on to its END line. Without one it ends with the last line that is base64 throughout.
_KEY_BODY = (r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
             r"|(?:" + _BREAK + r"[A-Za-z-]++: [^\r\n\\]++)*+"
             r"(?:" + _BREAK + r"(?:[A-Za-z0-9+/]{20,}+={0,2}+|[A-Za-z0-9+/]++(?:={1,2}+|(?![^\r\n\\\"'<]))))++)?")

RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY, encloses=True),
)
BASE_KINDS = ("assign", "access", "hex")


GAP = "\0"


def _fixed_parts(parsed) -> list[str]:
    """The alternatives of a parsed pattern as lower-case literals, with a gap for text that it leaves open."""
    alternatives = [""]
    for op, value in parsed:
        if op == sre.LITERAL:
            parts = [chr(value).lower()]
        elif op == sre.SUBPATTERN:
            parts = _fixed_parts(value[-1])
        elif op == sre.BRANCH:
            parts = [part for branch in value[1] for part in _fixed_parts(branch)]
        elif op == sre.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] == sre.LITERAL:
            parts = ["", *_fixed_parts(value[2])]
        else:
            parts = [GAP]
        alternatives = [a + b for a in alternatives for b in parts]
    return alternatives


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: every match of ``pattern`` holds one of the sets whole.

    Empty if some match may do without any trigram.
    """
    clauses = {frozenset(part[i:i + 3] for part in parts.split(GAP) for i in range(len(part) - 2))
               for parts in _fixed_parts(sre_parser.parse(pattern))}
    return [] if frozenset() in clauses else sorted(clauses, key=sorted)


def candidates(documents: DataFrame, rules: Sequence[Rule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that may hold a match: key and the kinds whose trigram query they satisfy."""
    clauses = [(i, rule.kind, t, len(clause)) for rule in rules
               for i, clause in enumerate(trigram_query(rule.pattern)) for t in clause]
    queries = documents.sparkSession.createDataFrame(clauses, "clause int, kind string, trigram string, needed int")
    trigrams = sorted({c[2] for c in clauses})
    lowered = documents.select(F.col(key).alias("key"), F.lower(text).alias("lowered"))
    index = lowered.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram")).distinct()
    return (index.join(F.broadcast(queries), "trigram").groupBy("key", "kind", "clause", "needed").count()
            .where("count = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def with_candidate_kinds(documents: DataFrame, rules: Sequence[Rule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` as a struct ``row`` beside ``kinds``: the rules to search each one for."""
    everywhere = F.array(*[F.lit(r.kind) for r in rules if not trigram_query(r.pattern)]).cast("array<string>")
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.alias("d").join(candidates(documents, rules, key, text).alias("c"), F.col(f"d.row.{key}").eqNullSafe(F.col("c.key")), "left")
    return joined.select("row", F.concat(F.coalesce("kinds", F.array().cast("array<string>")), everywhere).alias("kinds"))


def _matches(text: Column, rule: Rule) -> Column:
    """A rule's matches: the characters before each one since the last, its own text, and whether it counts."""
    pattern = F.lit(rule.pattern)
    found, judged = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (0, rule.group))
    return F.zip_with(F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("match")), judged,
                      lambda m, g: F.struct(m["before"].alias("before"), m["match"].alias("match"),
                                            (F.length(g) >= rule.shortest).alias("counts")))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``spans``, an array of (start, kind no., kind, end) in code points, end exclusive.

    Per kind, matches are the leftmost that don't overlap; a match that is too short
    is passed over with all its characters. Null and empty texts hold none. Rows with
    the same key stay apart.
    """
    searched = with_candidate_kinds(documents.select(key, text), rules, key, text)
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))

    def lengths_of(no: int, rule: Rule) -> Column:
        lengths = F.transform(_matches(body, rule), lambda m: F.struct(
            F.lit(no).alias("no"), F.length(m["before"]).alias("before"),
            F.length(m["match"]).alias("length"), m["counts"].alias("counts")))
        return F.when(F.array_contains("kinds", rule.kind) & F.rlike(body, F.lit(rule.pattern)), lengths)

    lengths = [lengths_of(no, rule) for no, rule in enumerate(rules)]
    found = written(searched.select(F.monotonically_increasing_id().alias("id"), F.col(f"row.{key}").alias("key"),
                                    F.flatten(F.array_compact(F.array(*lengths))).alias("found")), "secret_matches")

    # Starts are running totals over a document's matches of one kind.
    so_far = Window.partitionBy("id", "no").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.where(F.size("found") > 0).select("id", F.posexplode("found").alias("place", "m"))
             .select("id", "place", "m.*").withColumn("end", F.sum(F.col("before") + F.coalesce("length", F.lit(0))).over(so_far))
             .where("counts").groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("length")).alias("start"), "no",
                 F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("no") + 1).alias("kind"), "end"))).alias("spans")))
    empty = F.array().cast("array<struct<start:bigint,no:int,kind:string,end:bigint>>")
    return found.select("id", "key").join(spans, "id", "left").select(
        F.col("key").alias(key), F.coalesce(F.col("spans"), empty).alias("spans"))


def _masked(matches: Column, mask: str) -> Column:
    return F.transform(matches, lambda m: F.concat(
        m["before"], F.when(m["counts"], F.lit(mask)).otherwise(F.coalesce(m["match"], F.lit("")))))


def mask_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by its kind in angle brackets; all rows and columns stay."""
    searched = with_candidate_kinds(documents, rules, key, text).withColumn("masked", F.col(f"row.{text}"))
    for rule in sorted(rules, key=lambda r: not r.encloses):
        pieces = _masked(_matches(F.col("masked"), rule), f"<{rule.kind}>")
        searched = searched.withColumn("masked", F.when(
            F.array_contains("kinds", rule.kind) & F.rlike("masked", F.lit(rule.pattern)), F.array_join(pieces, "")
        ).otherwise(F.col("masked")))
    return searched.select(*[F.col("masked" if c == text else f"row.`{c}`").alias(c) for c in documents.columns])


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Job: where every document holds secrets, with counts and a digest of the basic kinds."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(_line(basic), 256).alias("base_sha256"), _line(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _line(spans: Column) -> Column:
    """Spans as one string: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
