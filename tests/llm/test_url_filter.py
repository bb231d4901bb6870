"""URL verdicts: rules by hand, model scores against models computed string by string."""

import random
from collections import Counter
from math import log

import pytest

from storemart.llm import url_filter
from storemart.llm.url_filter import best_threshold, host_and_path, judge_urls, matching_rule, scored, string_weights

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://A.Example.NET/en/7?q=/x": ("a.example.net", "/en/7", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net?x=/y": ("a.net", "", None),
        "x://example.com/de/a#b?c": ("example.com", "/de/a", "example.com/de/"),
        "http://a.org/fr/http://b.net/": ("a.org", "/fr/http://b.net/", "org/fr/"),
        "example.net/en/": ("", "", None),
        "http://é.org/fr/\nÄ": ("é.org", "/fr/\nÄ", "org/fr/"),
        "": ("", "", None),
        None: ("", "", None),
    }
    host, path = host_and_path()
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    found = rows.select("*", matching_rule(rows.host, rows.path, RULES).alias("rule")).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in found} == cases


class Model:
    """Character probabilities that mix contexts of every length, computed from plain counts."""

    def __init__(self, urls, order):
        self.order, self.followers = order, {}
        for url in urls:
            text = "^" + url + "$"
            for i in range(1, len(text)):
                for k in range(min(order, i) + 1):
                    self.followers.setdefault(text[i - k : i], Counter())[text[i]] += 1

    def probability(self, context, char):
        shorter = 1 / 256 if not context else self.probability(context[1:], char)
        seen = self.followers.get(context)
        if not seen:
            return shorter
        return (seen[char] + len(seen) * shorter) / (sum(seen.values()) + len(seen))

    def log_likelihood(self, url):
        text = "^" + url + "$"
        return sum(log(self.probability(text[max(0, i - self.order) : i], text[i])) for i in range(1, len(text)))

    def constant(self):
        """What the weights leave out for every character."""
        seen = self.followers[""]
        return log(len(seen) / (sum(seen.values()) + len(seen)))


@pytest.mark.parametrize("window", [3, 1000])
def test_scores_are_likelihood_ratios(spark, monkeypatch, window):
    monkeypatch.setattr(url_filter, "_WINDOW", window)
    rng = random.Random(8)
    good = ["http://" + "".join(rng.choices("abc/", k=rng.randint(1, 12))) for _ in range(40)]
    bad = ["http://" + "".join(rng.choices("bcd.é", k=rng.randint(1, 12))) for _ in range(25)]
    learn = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "url string, accepted boolean")
    new = ["http://abcd", "", "zzz", "http://é.b/" * 3, good[0], bad[0]]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(new)], "page_id long, url string")
    found = {r.page_id: r.score for r in scored(rows, string_weights(learn)).collect()}
    a, b = Model(good, url_filter.ORDER), Model(bad, url_filter.ORDER)
    for i, url in enumerate(new):
        ratio = (a.log_likelihood(url) - b.log_likelihood(url)) / (len(url) + 1) - (a.constant() - b.constant())
        assert found[i] == pytest.approx(ratio, abs=1e-9)


def test_threshold_weighs_both_kinds_alike(spark):
    scores = [(0.1, False)] * 50 + [(0.5, True)] * 4 + [(0.3, False)] * 2 + [(-90.0, False), (90.0, True)]
    rows = spark.createDataFrame(scores, "score double, accepted boolean")
    assert 0.3 < best_threshold(rows) < 0.5
    assert best_threshold(rows.where("accepted")) == 0.0


def test_verdicts(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    rows = [(i, f"http://{word('abcdef')}.example.net/en/{i}", "x") for i in range(200)]
    rows += [(1000 + i, f"http://{word('uvwxyz')}.example.net/fr/{i}", "x") for i in range(200)]
    like = [(2000 + i, f"http://{word('abcdef')}.example.org/en/{i}", "x") for i in range(50)]
    unlike = [(3000 + i, f"http://{word('uvwxyz')}.example.org/de/{i}", "x") for i in range(50)]
    odd = [(4000, None, None), (4001, "", None), (4001, "", None), (None, "http://" + "a/" * 50_000, None)]
    pages = spark.createDataFrame(rows + like + unlike + odd, "page_id long, url string, host string")
    found = judge_urls(pages, RULES).collect()
    verdicts = {r.page_id: r.verdict for r in found}
    assert len(found) == len(rows) + 104
    assert all(verdicts[i] == ("allow" if i < 1000 else "block") for i, _, _ in rows)
    assert sum(verdicts[i] == "allow" for i, _, _ in like) >= 48 and sum(verdicts[i] == "block" for i, _, _ in unlike) >= 48
    assert {r.verdict for r in judge_urls(pages.where("page_id >= 2000"), RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_no_python_in_the_plan(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://example.net/en/"), (3, "http://b.de/")], "page_id long, url string")
    plan = judge_urls(pages, RULES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
