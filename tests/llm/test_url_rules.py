"""URL verdicts against a search of all rules."""

from __future__ import annotations

import random
import re

from eventide.llm.url_rules import judge_urls


def _brute(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, default, None))
    return host, path, rule, verdict


def test_longest_rule_wins(spark):
    rng = random.Random(8)
    label = lambda: rng.choice(["a", "b", "ab", "com", "net", "É", "x-y", ""])
    rules = sorted({(".".join(label() or "q" for _ in range(rng.randint(1, 3))), rng.choice(["/", "/a", "/a/b", ""]), rng.choice(["allow", "block"])) for _ in range(40)})
    urls = [rng.choice(["http://", "HTTPS://", "x://", ""]) + ".".join(label() for _ in range(rng.randint(1, 5))) + rng.choice(["", "/", "/a", "/a/b/c", "?q=/a", "#f", "/a?x://y/"]) for _ in range(800)]
    urls += [None, "", "://", "http://COM", "http://b.com/a/b\nc", "http://com:80/"] + ["http://a.com/a"] * 300
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == {i: _brute(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0), "block").collect()} == {"block"}
