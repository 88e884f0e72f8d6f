"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

from collections import Counter
from itertools import product

import pytest

from coverlift.llm.html_blocks import parse_page
from coverlift.llm.html_text import (
    BoilerplateSettings,
    extract_main_text,
    find_repeated_substrings,
)
from coverlift.operators.frames import create_summary_df
from tests.llm.corpora import row_multiset, generate_text, with_conflicting_columns

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text, 1 < 2": "plain text, 1 < 2",
    "<nav>menu</nav><footer>end</footer>": "",
    """<!DOCTYPE html><html><head><title>tab</title><style>p{}</style><script>x="</p><p>no"</script></head>
    <body class="has-sidebar"><header>site</header><div class="cookie-notice">cookies</div><!-- <p>no</p> -->
    <main><p>breadcrumb<article class="tag-ads"><header><h1>T&eacute;te &amp;amp; &#x1F600;</h1></header>
    <P title="a > b">one\n <B>wo</B>rd<br>two <button>click</button>three<p><b>open<div id=ad-1>buy</div>
    <ul><li>a<li><a href=/b/>b</a></ul><form>sign up</form>last<p hidden>no</p></article>
    <section id="comments"><article>first!</article></section></main><aside>more</aside>
    """: "Téte &amp; 😀\n\none word two three\n\nopen\n\na\n\nb\n\nlast",
    "<div><a href=/>Home</a> <a href=/x>About</a></div><div>own <a href=/y>linked</a> words</i></div>": (
        "own linked words"
    ),
    "<div>outside</div><form><main><p>inside<div class=sidebar><p>no</div>": "inside",
    "<div class=sidebar-left><article>misnamed</article><div>other</div></div>": "misnamed",
    "<p>before</p>" + "<div>" * 50_000 + "deep" + '<a b="' * 50_000: "before\n\ndeep",
    "<div>" * 200
    + "<div>an advert</div><div><p>one<p>two three four five six seven eight</div>": (
        "one\n\ntwo three four five six seven eight"
    ),
    "<nav><a href=/>left open</a><h1>Title</h1><p>body<div class=comment-list><p>a b": "Title\n\nbody",
    "<p>brief<div id=comments><p>a comment that is many times longer than what it is about</div>": "brief",
    """<header><h1>Site</h1><p>its motto</header><article><h1>Title</h1><section id=cookies><p>bake</section>
    <pre>x <span class=comment># why</span></pre><table><tr class=header><th>top</table></article>""": (
        "Title\n\nbake\n\nx # why\n\ntop"
    ),
    "<form>sign up</form><div class=ad><p>buy this</div>": "",
    "<article>" + "<p>long page" * 50_000: "\n\n".join(["long page"] * 50_000),
}


def extract(spark, rows, **settings):
    pages = with_conflicting_columns(
        create_summary_df(spark, rows, "page_id bigint, url string, html string")
    )
    return extract_main_text(pages, BoilerplateSettings(**settings))


def test_single_page_hosts_are_extracted_using_markup(spark):
    rows = [
        (page_id, f"https://site{page_id}.example/", html)
        for page_id, html in enumerate(SINGLE_PAGE_CASES)
    ]
    assert [
        row.text for row in extract(spark, rows).orderBy("page_id").collect()
    ] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("shard_bytes", [10**6, 7000])
def test_removes_per_host_boilerplate_regardless_of_markup_and_sharding(
    spark, chance, shard_bytes
):
    def random_line(n_words):
        return " ".join(generate_text(chance, n_words).split())

    banner = random_line(40)
    footer = random_line(15)
    rare_block = random_line(12)
    notice = random_line(14)
    articles = [
        [random_line(chance.randint(15, 60)) for _ in range(chance.randint(1, 4))]
        for _ in range(60)
    ]
    articles[40:] = [articles[0]] * 20
    rows, expected = [], {}
    for page_id, blocks in enumerate(articles):
        body = "".join(f"<p>{block}</p>" for block in blocks) + (
            f"<div>{rare_block}</div>" if page_id in (5, 31) else ""
        )
        html = f"<div>Log in</div><div>{banner}</div>{body}<div>Page {page_id}: {footer}</div>"
        rows.append(
            (
                page_id,
                f"{chance.choice(['http://', 'https://u@'])}Soup.example:80/{page_id}",
                html,
            )
        )
        expected[page_id] = "\n\n".join(blocks)
    for page_id in range(100, 110):
        blocks = [random_line(30), banner if page_id < 104 else random_line(20)]
        rows.append(
            (
                page_id,
                "//news.example",
                f"<article><p>{blocks[0]}<div>{notice}</div><p>{blocks[1]}",
            )
        )
        expected[page_id] = "\n\n".join(blocks)
    assert (
        dict(
            extract(spark, rows, shard_bytes=shard_bytes)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_removes_non_repeating_ads_outside_main_content(spark, chance):
    def random_line(n_words):
        return " ".join(generate_text(chance, n_words).split())

    terms = random_line(20)
    quotation = random_line(12)
    rows = []
    expected = {}
    layouts = {
        "flat": "<div><h1>{}</h1><p>{}<p>{}</p><div>{}</div></div>",
        "sections": "<div><div><h2>{}</h2><p>{}</div><div><p>{}</div><ul><li>{}</ul></div>",
    }
    for page_id in range(20):
        host = list(layouts)[page_id % 2]
        blocks = [random_line(5), random_line(90), random_line(12), random_line(6)]
        if page_id in (0, 2):
            blocks[2] = quotation
        html = f"<div>{random_line(9)}</div>{layouts[host].format(*blocks)}<div>{random_line(9)}</div><p>{terms}"
        rows.append((page_id, f"//{host}.example", html))
        expected[page_id] = "\n\n".join(blocks)
    blocks = [random_line(5), random_line(8), random_line(60), random_line(60)]
    rows.append(
        (
            20,
            "//divs.example",
            "<div><h1>{}</h1><p>{}</div><div>{}</div><div>{}</div>".format(*blocks),
        )
    )
    expected[20] = "\n\n".join(blocks)
    assert dict(extract(spark, rows).select("page_id", "text").collect()) == expected


# Each host wraps the article blocks {0} {1} {2} in misleading markup and repeats the boilerplate {same} on every page.
MISLEADING_LAYOUTS = {
    "form": "<form><div>{same}</div><div><h1>{0}</h1><p>{1}<p>{2}</div><form><p>Write to us</form></form>",
    "wrapper": '<div class="content sidebar-right"><p>{0}<p>{1}<p>{2}</div><div>{same}</div>',
    "column": "<div id=sidebar><div>{0}</div><div>{1}</div><div>{2}</div></div><p>{same}",
    "teaser": "<article><h1>Read on</h1><p>{same}</article><div><p>{0}<p>{1}<p>{2}</div>",
    "names": '<article><p>{0}<h2 id="social-history">{1}</h2><section id="related-work"><p>{2}</section></article>',
    "notice": "<article><h1>{0}</h1><p>{1}<p>{same}<p>{2}</article>",
}


def test_repetition_overrides_misleading_markup_for_any_article_length(spark, chance):
    boilerplate = " ".join(generate_text(chance, 60).split())
    rows = []
    expected = {}
    for page_id, (host, size) in enumerate(
        product(MISLEADING_LAYOUTS, [1, 3, 10, 20, 100] * 2)
    ):
        blocks = [
            " ".join(generate_text(chance, n_words).split())
            for n_words in (7, size, size)
        ]
        rows.append(
            (
                page_id,
                f"//{host}",
                MISLEADING_LAYOUTS[host].format(*blocks, same=boilerplate),
            )
        )
        expected[page_id] = "\n\n".join(blocks)
    assert dict(extract(spark, rows).select("page_id", "text").collect()) == expected

    markup_only_rows = extract(spark, rows, shared_share=2.0).collect()
    mismatched_hosts = {
        row.url[2:] for row in markup_only_rows if row.text != expected[row.page_id]
    }
    assert mismatched_hosts == MISLEADING_LAYOUTS.keys() - {"names"}


@pytest.mark.parametrize("shard_bytes", [10**6, 3000])
def test_repeated_substrings_match_brute_force_counts_per_host(
    spark, chance, shard_bytes
):
    pages_per_host = {"large": 150, "small": 6}
    ngram_page_counts = Counter()
    rows = []
    for host, n_pages in pages_per_host.items():
        for _ in range(n_pages):
            html = " ".join(
                chance.choices(
                    ["a", "b", "c", "<p>"], [5, 3, 2, 1], k=chance.randint(0, 30)
                )
            )
            tokens = parse_page(html)[0].split()
            ngram_page_counts.update(
                {(host, *tokens[i : i + 4]) for i in range(len(tokens) - 3)}
            )
            rows.append((len(rows), f"//{host}", html))
    min_pages = {
        host: max(2, 0.1 * n_pages) for host, n_pages in pages_per_host.items()
    }
    settings = BoilerplateSettings(
        min_tokens=4, shared_share=0.1, shard_bytes=shard_bytes
    )
    repeated_df = find_repeated_substrings(
        create_summary_df(spark, rows, "page_id bigint, url string, html string"),
        settings,
    )
    assert row_multiset(repeated_df.drop("substring")) == Counter(
        (key[0], n) for key, n in ngram_page_counts.items() if n >= min_pages[key[0]]
    )


def test_preserves_duplicate_rows_with_null_ids_and_handles_empty_input(
    spark, chance, too_large_to_broadcast
):
    text = " ".join(generate_text(chance, 40).split())
    assert row_multiset(
        extract(spark, [(None, None, f"<p>{text}")] * 9, shard_bytes=100)
    ) == Counter({(None, None, text): 9})
    assert extract(spark, []).isEmpty()
