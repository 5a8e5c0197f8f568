"""Allow and block decisions for web addresses that hold for all aliases of a page.

Redirects and canonical links tell that two addresses mean one page. Addresses connected by such
links form a class, and a rule for one of them decides for all that no rule names. Everything runs as
joins and aggregates on addresses, so lists of rules can be long and classes large.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsync.llm.components import connected_components
from marketsync.llm.stored import StoredTables

#: Markup whose links do not count: comments, scripts and styles, up to the end if they are left open.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template)\b.*?(?:</\1\s*>|\z)"
_LINK_TAG = r"(?i)<(?:link|meta)\b[^<>]*>"
_ADDRESS = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"


def _small(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z as a-z; else empty."""
    return _small(_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty for null and without ``://``."""
    return _part(url, 2)


def page_address(url: Column) -> Column:
    """Host, path and query: addresses that differ only in scheme or fragment are the same."""
    return F.concat(url_host(url), url_path(url), _part(url, 3))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute's value, in double quotes, single quotes or none; character references for ``&`` are read."""
    pattern = rf"""(?i)[\s"']{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    value = F.concat(*(F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)))
    return F.trim(F.regexp_replace(value, "(?i)&(?:amp|#38|#x26);", "&"))


def _resolved(link: Column, url: Column) -> Column:
    """The address that ``link`` means on the page at ``url``."""
    reference = F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.regexp_extract(url_path(url), r"^.*/", 0)
    path = F.when(reference == "", url_path(url)).when(reference.startswith("/"), reference).otherwise(F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), reference))
    steps = F.split(path, "/")
    up = lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    last = F.when(F.element_at(steps, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    path = F.when(path.rlike(r"(^|/)\.\.?(/|$)"), F.array_join(F.concat(F.aggregate(steps, F.array().cast("array<string>"), up), last), "/")).otherwise(path)
    query = F.regexp_extract(link, r"^[^?#]*(\?[^#]*)", 1)
    query = F.when((reference == "") & (query == ""), _part(url, 3)).otherwise(query)
    here = F.concat(url_host(url), path, query)
    return F.when(link.rlike(r"^(?i)https?://"), page_address(link)).when(link.startswith("//"), page_address(F.concat(F.lit(":"), link))).when(~link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), here)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a`` and ``b``: addresses of pages, and those that their canonical links and ``refresh``
    redirects name. Links to other schemes than http, empty links and links to the page itself give no row."""
    html = F.regexp_replace(html_col, _HIDDEN, "")
    marked = pages.where(F.col(html_col).rlike("(?i)canonical|refresh") & F.col(url_col).contains("://"))
    tags = marked.select(F.col(url_col).alias("url"), F.explode(F.regexp_extract_all(html, F.lit(_LINK_TAG), F.lit(0))).alias("tag"))
    canonical = F.when(F.array_contains(F.split(F.lower(_attribute(F.col("tag"), "rel")), r"\s+"), "canonical"), _attribute(F.col("tag"), "href"))
    moved = F.regexp_extract(_attribute(F.col("tag"), "content"), r"""(?i)^[\d.\s]*[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1)
    redirect = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh", F.trim(moved))
    links = tags.select("url", F.coalesce(F.when(F.lower("tag").startswith("<link"), canonical), redirect).alias("link")).where("link <> ''")
    return links.select(page_address(F.col("url")).alias("a"), _resolved(F.col("link"), F.col("url")).alias("b")).where("a <> b")


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each distinct host and path that a rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and
    all subdomains where the path starts with the rule's. The longest rule wins; of equal ones, allow.
    Hosts are joined by their endings, and paths by beginnings of the lengths that the host's rules have.
    """
    rules = rules.select(_small(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna().distinct()
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    asked = addresses.select("host", "path").distinct()
    endings = asked.withColumn("rule_host", F.explode(F.array_distinct(F.array(*(F.substring_index("host", ".", -k) for k in range(1, labels + 1))))))
    begun = endings.join(lengths, "rule_host").withColumn("length", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
    found = begun.withColumn("rule_path", F.substring("path", F.lit(1), F.col("length"))).join(rules, ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allowed"), rule.alias("rule"), "verdict"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judged_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", redirects: DataFrame | None = None) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The rule that fits an address decides it; see :func:`matching_rules`. An address without one takes the
    decision of its class: allow if a rule allows any address of the class, else block if a rule
    blocks one, else allow. Classes are connected by the pages' canonical links and redirects, and by
    ``redirects``, if given: URLs ``source`` and ``target``, as a crawler logs them. Addresses need
    not be pages of the table to link others or to pass on a decision. Rows with a null URL, or
    one without ``://``, have an empty host and path and are allowed.
    """
    tables = StoredTables(pages.sparkSession)
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.union(redirects.select(page_address(F.col("source")), page_address(F.col("target")))).where("a <> b")
    classes = connected_components(tables.write(links.distinct(), "links"))
    linked = classes.select("component", "id", url_host(F.concat(F.lit("://"), "id")).alias("host"), url_path(F.concat(F.lit("://"), "id")).alias("path"))
    decisions = linked.join(matching_rules(linked, rules), ["host", "path"]).groupBy("component").agg(F.min("verdict").alias("of_class"))
    inherited = classes.join(decisions, "component").select(F.col("id").alias("address"), "of_class")

    url = F.col(url_col)
    rows = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"), page_address(url).alias("address"))
    judged = rows.join(matching_rules(rows, rules), ["host", "path"], "left").join(inherited, "address", "left")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("verdict", "of_class", F.lit("allow")).alias("verdict"))
