"""URL filtering by fixed rules and by association rules mined from labelled URLs.

Frequent-pattern growth finds combinations of URL tokens that come with bad
pages. Rules stay if enough labelled URLs support them and most of those are
bad, and if no part of the combination is already a rule. A URL is matched
through an index from each rule's rarest token.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.llm.storage import batch_of, map_batches, stored
from sirenflow.session import ship_package

# A rule needs this many labelled URLs, and this share of bad ones among them.
LEAST_PAGES = 20
LEAST_CONFIDENCE = 0.6
# Rules are held in memory wherever pages are judged.
MOST_RULES = 1_000_000
_BAD = "label=bad"


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def url_tokens(url: str | None) -> list[str]:
    """Distinct parts of a URL by place: host labels, path parts, endings and query names."""
    host, path = host_and_path(url)
    query = re.search(r"\?([^#]*)", url or "")
    parts = [p for p in path.split("/") if p]
    tokens = [f"host={x}" for x in host.split(".") if x] + [f"path={p}" for p in parts if not re.match(r"\d", p)]
    tokens += [f"ending={p.rpartition('.')[2]}" for p in parts[-1:] if "." in p]
    tokens += [f"query={x.partition('=')[0]}" for x in (query[1].split("&") if query else []) if x]
    return sorted(set(tokens))


def _collected(rules: DataFrame, known: int) -> list[frozenset[str]]:
    """The token combinations in ``rules``, sorted, unless they are too many with the ``known`` ones."""
    found = rules.limit(MOST_RULES - known + 1).collect()
    if len(found) + known > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules: ask for more pages a rule")
    return sorted((frozenset(r[0]) for r in found), key=sorted)


def mine_rules(labelled: DataFrame, least_pages: int = LEAST_PAGES) -> list[frozenset[str]]:
    """Token combinations that mark bad pages, from ``url`` and ``bad``.

    A rule needs ``least_pages`` pages, whatever the size of the table. Tokens
    that are rules alone, or on too few bad pages for any rule, are left out
    before combinations are mined. Rows with a null label or without tokens
    are left out; without enough bad pages there are no rules.
    """
    ship_package(labelled.sparkSession)
    tokens = F.udf(url_tokens, T.ArrayType(T.StringType()))
    pages = labelled.where("bad is not null").select(tokens("url").alias("items"), "bad").where(F.size("items") > 0)
    pages = stored(pages.withColumn("page", F.monotonically_increasing_id()), "labelled-urls")
    each = pages.select("page", "bad", F.explode("items").alias("token"))
    pages_of = F.struct(F.sum(F.xxhash64("page").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("page", F.lit(1)))).alias("pages")
    counts = each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), pages_of)
    is_rule = (F.col("n") >= least_pages) & (F.col("n_bad") >= LEAST_CONFIDENCE * F.col("n"))
    counts = stored(counts.where(F.col("n_bad") >= LEAST_CONFIDENCE * least_pages).withColumn("is_rule", is_rule), "url-tokens")
    rules = _collected(counts.where("is_rule").select(F.array("token")), 0)

    together = counts.where("not is_rule").groupBy("n", "pages").agg(F.min("token").alias("token"), F.collect_list("token").alias("tokens"))
    together = stored(together.select("token", "tokens"), "url-token-groups")
    items = each.join(together.select("token"), "token").groupBy("page").agg(
        F.collect_list("token").alias("items"), F.first("bad").alias("bad")
    )
    items = stored(items.select(F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items")), "url-items")
    total = items.count()
    if total < least_pages:
        return rules
    # Half a page less, so that rounding never asks for one more.
    support = (LEAST_CONFIDENCE * least_pages - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == _BAD)
    found = found.where(F.round(F.col("support") / F.col("confidence") * total) >= least_pages)
    found = stored(found.select("antecedent", F.monotonically_increasing_id().alias("rule")), "url-combinations")
    parts = found.select("rule", F.size("antecedent").alias("size"), F.explode("antecedent").alias("token")).join(together, "token")
    found = stored(parts.groupBy("rule", "size").agg(F.flatten(F.collect_list("tokens")).alias("antecedent")), "url-rules")
    for size in sorted(r.size for r in found.select("size").distinct().collect()):
        index = rule_index([r for r in rules if len(r) > 1])
        is_new = F.udf(lambda a, index=index: not any(r <= set(a) for t in a for r in index.get(t, ())), T.BooleanType())
        rules += _collected(found.where(F.col("size") == size).where(is_new("antecedent")).select("antecedent"), len(rules))
    return rules


def rule_index(rules: list[frozenset[str]]) -> dict[str, list[frozenset[str]]]:
    """Rules by the token that the fewest of them share."""
    uses, index = Counter(t for r in rules for t in r), defaultdict(list)
    for rule in rules:
        index[min(rule, key=lambda t: (uses[t], t))].append(rule)
    return dict(index)


def fixed_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule that fits: its host or a subdomain of it, and the start of its path."""
    fits = []
    for rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append(rule)
    return max(fits, key=len, default=None)


_VERDICT = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])


def judge_pages(pages: DataFrame, rules: dict[str, str], mined: list[frozenset[str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` maps a host and path, such as ``example.com/en/``, to allow or
    block; the longest that fits decides. Without one, ``rule`` is null and a
    url that holds all tokens of a mined combination is blocked.
    """
    index = rule_index(mined)

    def verdicts(batches):
        for batch in batches:
            out = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule = fixed_rule(host, path, rules)
                if rule:
                    verdict = rules[rule]
                else:
                    tokens = set(url_tokens(url)) if index else set()
                    verdict = "block" if any(r <= tokens for t in tokens for r in index.get(t, ())) else "allow"
                out.append((host, path, rule, verdict))
            yield batch_of(_VERDICT, batch.column(0), *(zip(*out) if out else [[]] * 4))

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return map_batches(rows, verdicts, "page_id long, host string, path string, rule string, verdict string")
