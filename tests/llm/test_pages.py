import json
import time

import pytest
from pyspark.sql import functions as F

from quarry.llm.html_text import extract_text, main_text, merge, parse, pruned, template_of, wrapper_of
from quarry.llm.url_rules import Rule, build_cascade, is_listed, judge_urls

PAGE = (
    "<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t='</p>';</script></head><body>"
    "<nav><ul><li>Menu {k}</ul></nav><div class='cookie notice'>We use {k} cookies</div><!-- <p>no</p> -->"
    "{article}<section id=comments><p>Reader {k} says so</p></section><aside>See {k}</aside>"
    "<form><label>Mail {k}</label></form><footer>&copy; {k}</footer></body></html>"
)


def _extracted(spark, pages):
    rows = spark.createDataFrame([(k, u, h, "x") for k, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    return [r.text for r in extract_text(rows).orderBy("id").collect()]


def test_marked_articles_are_taken_without_what_all_pages_say(spark):
    article = "<article><header class='entry-header'><h1>Title &amp; {k}</h1></header><p>One {k}\n  <b>bold</b>word<br>two<p>Subscribe to our letter</article>"
    pages = [("http://a.org/x", PAGE.replace("{article}", article).replace("{k}", str(k))) for k in range(4)]
    assert _extracted(spark, pages) == [f"Title & {k}\nOne {k} boldword two" for k in range(4)]


def test_unmarked_articles_are_found_by_what_varies(spark):
    article = "<div class=body><div class=box><h2>Our house style</h2><p>Story {k} begins {k}</p><p>and {k} goes on</p></div></div>"
    pages = [("http://b.org/x", PAGE.replace("{article}", article).replace("{k}", str(k) * 9)) for k in range(4)]
    assert _extracted(spark, pages) == [f"Story {str(k) * 9} begins {str(k) * 9}\nand {str(k) * 9} goes on" for k in range(4)]


def test_texts_that_open_alike_are_no_template(spark):
    notice = "<div><h2>Notice {k}</h2><p>" + "The office hereby gives notice. " * 9 + "It concerns case {k}.</p></div>"
    pages = [("http://n.org/x", notice.replace("{k}", str(k))) for k in range(4)]
    assert [text.endswith(f" It concerns case {k}.") for k, text in enumerate(_extracted(spark, pages))] == [True] * 4


def test_headline_and_lead_beside_the_text_stay(spark):
    page = "<body><h1>Head {k}</h1><p>Lead {k}</p><div><p>" + "Story {k} goes on. " * 30 + "</p><h2>Part {k}</h2></div></body>"
    pages = [("http://l.org/x", page.replace("{k}", str(k))) for k in range(4)]
    assert [text.split("\n")[:2] for text in _extracted(spark, pages)] == [[f"Head {k}", f"Lead {k}"] for k in range(4)]


def test_constant_lines_do_not_take_their_siblings_along(spark):
    page = "<body><p>By our own staff</p><h2>Head {k}</h2><p>Story {k}</p><p>By our own staff</p><p>More {k}</p></body>"
    pages = [("http://s.org/x", page.replace("{k}", str(k))) for k in range(4)]
    assert _extracted(spark, pages) == [f"Head {k}\nStory {k}\nMore {k}" for k in range(4)]
    assert _extracted(spark, [("http://r.org", "<div><p>Ha</p></div>" * 3 + "<h2>End</h2>")]) == ["Ha\nHa\nHa\nEnd"]
    assert _extracted(spark, [("http://r.org", "<p>A page with copies</p>")] * 3) == ["A page with copies"] * 3


@pytest.mark.parametrize(
    "page",
    [
        "<form id=form1><nav>Menu {k}</nav><h1>Head {k}</h1><p>Story {k}</p></form>",
        "<form id=form1><div class=menu>Menu {k}</div><p>Head {k}</p><p>Story {k} is much longer than the menu</p></form>",
        "<div class='layout with-sidebar'><div class=sidebar>See {k}</div><h2>Head {k}</h2><p>Story {k} goes on</p></div>",
        "<article id=post-{k}><h1>Head {k}</h1><p class=share-price>Story {k}</p><div class='ad'>Buy {k}</div></article>",
        "<main><h1>Head {k}</h1><p>Story {k}</p><section class=comments><article>I say {k}</article></section></main>",
    ],
)
def test_marks_alone_do_not_make_a_frame(spark, page):
    texts = _extracted(spark, [("http://f.org/x", page.replace("{k}", str(k))) for k in range(4)])
    assert [[line[:7] for line in text.split("\n")] for text in texts] == [[f"Head {k}", f"Story {k}"[:7]] for k in range(4)]


def test_edited_copies_are_no_template(spark):
    story = "".join(f"<p>Paragraph {k} of a long story that several pages tell.</p>" for k in range(9))
    pages = [("http://c.org/x", f"<article><h1>Copy {k}</h1>{story}</article>") for k in range(4)]
    assert [text.count("\n") for text in _extracted(spark, pages)] == [9] * 4


def test_wrappers_stay_small_and_take_time_in_proportion():
    def learnt(n):
        started = time.process_time()
        whole = wrapper_of(parse(""))
        for k in range(n):
            body = "".join(f"<{'p' if (k >> j) & 1 else 'ul'} id=x{k}>Text {k} {j}</p></ul>" for j in range(8))
            merge(whole, wrapper_of(parse(f"<article id='post-{k}' class='c{k}'>{body}<p>By us</p></article>")))
        return time.process_time() - started, len(json.dumps(pruned(whole, n))), template_of(pruned(whole, n))

    learnt(100)
    (short, small, template), (long, same, again) = learnt(1000), learnt(4000)
    assert long < 8 * short and same < 2 * small and len(template) == len(again) == 1


def test_odd_pages_have_a_text(spark):
    pages = [(None, None), ("http://c.org", ""), ("c", "plain &lt;text&gt;"), ("http://d.org/", "<p>cut off <b"), ("http://e.org", "<p>" * 300 + "deep")]
    assert _extracted(spark, pages) == ["", "", "plain <text>", "cut off", "deep"]
    assert _extracted(spark, pages[:0]) == []
    assert main_text("<article>x<", []) == "x<"


def _fits(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host + r.path), r.block), default=None)


def test_longest_rule_wins(spark):
    rules = [Rule("net", "/", True), Rule("good.net", "/en/", False), Rule("bad.com", "/x", True), Rule("org", "/fr/", False)]
    urls = {
        "http://a.good.net/en/1?q#f": ("a.good.net", "/en/1"),
        "HTTPS://GOOD.NET/de": ("good.net", "/de"),
        "http://notgood.net/en/": ("notgood.net", "/en/"),
        "http://bad.com/xylophone": ("bad.com", "/xylophone"),
        "http://net": ("net", ""),
        "http://x.org?u=http://y.net/": ("x.org", ""),
        "no scheme/en/": ("", ""),
        "http://ÄB.org/fr/é\n": ("Äb.org", "/fr/é\n"),
        None: ("", ""),
    }
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, path string")
    got = [(r.host, r.path, r.rule, r.blocked) for r in judge_urls(rows, rules).orderBy("id").collect()]
    want = []
    for host, path in urls.values():
        rule = _fits(host, path, rules)
        want.append((host, path, rule and rule.host + rule.path, bool(rule and rule.block)))
    assert got == want
    assert judge_urls(rows.limit(0), rules).collect() == []
    assert judge_urls(rows, []).where("blocked or rule is not null").count() == 0


@pytest.mark.parametrize("listed", [1, 40, 1500])
def test_cascade_is_exact_on_its_universe(spark, listed):
    universe = spark.range(3000).select(F.concat(F.lit("key"), "id").alias("key"))
    inside = universe.where(F.substring("key", 4, 9).cast("int") < listed)
    cascade = build_cascade(inside, universe)
    assert universe.where(is_listed(F.col("key"), cascade)).exceptAll(inside).count() == 0
    assert universe.where(is_listed(F.col("key"), cascade)).count() == listed
