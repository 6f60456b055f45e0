import random
from datetime import date, datetime
from urllib.parse import urlsplit

from epiboard.llm.url_filters import judge_captures

ENTRIES = "rule string, listed_on date, verdict string"
CAPTURES = "page_id int, url string, fetched_at timestamp, rule int"


def plain_verdict(url, fetched, entries):
    """The verdict by going through all entries in order of their days."""
    if url is None or fetched is None:
        return None, None, None
    parts = urlsplit(url)
    host = (parts.hostname or "").rstrip(".")
    segments = [part for part in parts.path.lower().split("/") if part]
    order = {"remove": 0, "allow": 1, "block": 2}
    best = None
    for rule in {entry[0] for entry in entries}:
        domain, *path = rule.split("/")
        if not (host == domain or host.endswith("." + domain)) or segments[:len(path)] != path:
            continue
        known = [entry for entry in entries if entry[0] == rule and entry[1] <= fetched.date()]
        if known:
            _, since, verdict = max(known, key=lambda entry: (entry[1], order[entry[2]]))
            if verdict != "remove":
                best = max(best or (), (domain.count("."), len(path), rule, verdict, since))
    return (best[3], best[2], best[4]) if best else (None, None, None)


def test_verdicts_equal_brute_force(spark):
    dice = random.Random(4)
    rules = ["a.org", "b.a.org", "c.b.a.org", "org", "a.org/x", "b.a.org/x", "b.a.org/x/y", "x.net",
             "a.org/x/y/z", "x.net/x/y/z/1/2"]
    day = lambda: date(2022, dice.randint(1, 12), dice.randint(1, 28))
    entries = [(dice.choice(rules), day(), dice.choice(["block", "allow", "remove"])) for _ in range(60)]
    entries += [(entries[0][0], entries[0][1], verdict) for verdict in ("remove", "block", "allow")]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "HTTPS://me:pw@") for host in
            ("a.org", "B.a.org.", "c.b.a.org:80", "ba.org", "x.net") for path in
            ("", "/", "/x?q=1", "/X/y/z", "/x/y/z/1/2/3", "//x/y#f", "?x=/x")] + [None, "", "no url", "mailto:a@a.org"]
    rows = [(n, url, datetime.combine(day(), datetime.min.time()), n) for n, url in enumerate(urls * 6)]
    rows += [(9000, urls[0], None, 1), rows[0], rows[0]]
    odd = [(None, date(2022, 1, 1), "block"), ("a.org", None, "block"), ("a.org", date(2022, 1, 1), "?")]
    found = judge_captures(spark.createDataFrame(rows, CAPTURES),
                           spark.createDataFrame(entries + odd, ENTRIES)).collect()
    wanted = [(row[0], row[1], row[2], *plain_verdict(row[1], row[2], entries)) for row in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_no_python_and_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.org", datetime(2022, 5, 5), 1)], CAPTURES)
    entries = spark.createDataFrame([], ENTRIES)
    judged = judge_captures(captures, entries)
    assert judged.first().verdict is None
    assert judge_captures(captures.limit(0), entries).collect() == []
    plan = judged._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
