"""Allow or block pages using URL glob rules, evaluated in a single pass without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.columns import pack_rows, unpacked
from marginbook.llm.globs import GlobAutomaton, escape
from marginbook.llm.tasks import map_texts, sanitize_text

ALLOW, BLOCK = "allow", "block"

# The automaton's bitmasks use 64 bytes per pattern byte, so this caps the broadcast at about 70 MB.
MAX_PATTERN_BYTES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for canonical URLs (host + path) that match any of its globs (see `globs`)."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {self.name} must be {ALLOW} or {BLOCK}")


def glob_rule(verdict: str, glob: str) -> UrlRule:
    """Build a rule from a single glob pattern, such as `*.example.com/**.exe`."""
    return UrlRule(glob, verdict, (glob,))


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule matching the `path` prefix on a host and all its subdomains. `host` must be lowercase."""
    if not path.startswith("/"):
        raise ValueError("a path starts with a slash")
    site_glob = f"{escape(host + path)}**"
    return UrlRule(host + path, verdict, (site_glob, f"*.{site_glob}"))


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` (the name of the applied rule) and `verdict` columns without dropping any rows.

    The host follows the first `://`, with ASCII letters lowercased, and the path runs from there to `?` or `#`.
    Both are empty if the URL is null or has no `://`. The matching rule with the longest name takes precedence,
    with ties broken by input order. If no rule matches, `rule` is null and the verdict is `default`.
    """
    ranked_globs = [
        (glob, rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for glob in rule.globs
    ]
    if sum(len(glob.encode()) + 1 for glob, _ in ranked_globs) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the patterns take more than {MAX_PATTERN_BYTES} bytes; join a list of plain hosts instead"
        )
    outcomes = [
        (None, default),
        *((rule.name, rule.verdict) for _, rule in ranked_globs),
    ]
    outcomes = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )
    automaton = pages.sparkSession.sparkContext.broadcast(
        GlobAutomaton([glob for glob, _ in ranked_globs])
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.value.first_matches(urls) + 1)

    host, path = (
        F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    packed_df = pack_rows(
        pages, host=F.translate(host, ascii_uppercase, ascii_lowercase), path=path
    )
    outcome = map_texts(
        pages.sparkSession,
        match_rules,
        F.concat("host", "path"),
        "rule string, verdict string",
    )
    return unpacked(
        packed_df.withColumn("outcome", outcome),
        "host",
        "path",
        rule="outcome.rule",
        verdict="outcome.verdict",
    )
