import random
from datetime import date, timedelta

from parcelcast.llm.url_lists import host_of, listed_captures

CAPTURES = "url string, fetched_on date, host string, _day string"
CHANGES = "list string, host string, listed boolean, day date"
#: Made-up hosts.
HOSTS = ["a.example.com", "b.a.example.com", "example.com", "other.example", "com"]


def brute_force(url_host, day, changes):
    found = set()
    for name in {c[0] for c in changes if None not in c}:
        for host in HOSTS:
            if day and url_host and (url_host == host or url_host.endswith("." + host)):
                log = [(c[3], c[2]) for c in changes if None not in c and c[0] == name and c[1].lower() == host and c[3] <= day]
                if log and max(log)[1]:
                    found.add(name)
    return sorted(found)


def test_equals_replaying_the_log(spark):
    draw = random.Random(3)
    day = lambda: date(2025, 1, 1) + timedelta(draw.randrange(12))
    changes = [(draw.choice("xyz"), draw.choice(HOSTS), draw.random() < 0.6, day()) for _ in range(60)]
    changes += [changes[0], ("x", "A.Example.com", True, day()), (None, "com", True, day()), ("x", None, True, day()), ("x", "com", None, day())]
    rows = [(f"https://u:p@{draw.choice(HOSTS).upper()}:80/p?q#f", day(), "old", "x") for _ in range(80)]
    rows += [rows[0], ("https://example.com./", day(), None, None), ("no url", day(), "x", "x"), (None, None, None, None),
             ("http://example.com", None, "x", "x"), ("http://" + "a." * 300 + "com/", day(), "x", "x")]
    found = listed_captures(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame(changes, CHANGES))
    assert found.columns == ["url", "fetched_on", "host", "_day", "lists"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.lists == brute_force(row.host, row.fetched_on, changes)


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.example/", date(2025, 1, 1), "", "")], CAPTURES)
    none = spark.createDataFrame([], CHANGES)
    assert [r.lists for r in listed_captures(captures, none).collect()] == [[]]
    assert listed_captures(captures.limit(0), none).count() == 0
    assert captures.select(host_of(captures["url"])).first()[0] == "a.example"


def test_hosts(spark):
    # Made-up addresses.
    hosts = {"http://[2001:db8::1]:80/x": "[2001:db8::1]", "http://a@b@evil.example/x": "evil.example", "http://x.example?@y.example": "x.example",
             "HTTPS://A.Example.:443": "a.example", "http:///x": None, "mailto:a@b.example": None}
    urls = spark.createDataFrame([(url,) for url in hosts], "url string")
    assert {r.url: r.host for r in urls.select("url", host_of(urls["url"]).alias("host")).collect()} == hosts
