"""Page and vector operators on small rows made up for these tests."""

import hashlib
from base64 import b32encode

import numpy as np

from chatlens.llm.html_text import extract_text
from chatlens.llm.near_vectors import near_vector_groups
from chatlens.llm.warc import read_archives, read_frame, read_seek_table, parse_record, store_of, write_archives


def test_main_text_without_site_template(spark):
    def page(i):
        return (
            f"<html><head><title>t</title><script>a='</p>'</script></head><body><nav>menu</nav><main><h1>Title {i}</h1>"
            f"<div><p>Join our&nbsp;club today</p></div><p>First &amp; <b>bold</b>\n text {i}<p>Second<br>line {i}"
            "<aside>side</aside><section class='post-comments'><p>me too</p></section></main><footer>foot</footer>"
        )

    rows = [(i, f"https://Site.example/p/{i}", page(i)) for i in range(20)]
    rows += [(20, None, None), (21, "no url", ""), (22, "https://other.example", page(22)), (23, "x", "plain <text")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3][0] == "Title 3\nFirst & bold text 3\nSecond line 3"
    assert found[22][0] == "Title 22\nJoin our club today\nFirst & bold text 22\nSecond line 22"
    assert found[20] == found[21] == ("", 0) and found[23][0] == "plain <text" and len(found) == 24


def test_an_article_stored_many_times_is_no_template(spark):
    def page(i, story):
        return f"<body><p>Join our club today</p><article><p>Opening of {story}</p><p>End of {story}</p></article><p>Seen {i}</p></body>"

    rows = [(i, f"https://site.example/?from={i}", page(i, "one story" if i < 12 else f"story {i}")) for i in range(24)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found if r.page_id < 12} == {"Opening of one story\nEnd of one story"}


def test_archives_read_back(spark, tmp_path):
    rows = [(3, "u", "same é"), (1, None, "same é"), (2, "v", None), (5, "w", ""), (4, "x\r\ny", "z" * 600_000), (None, "n", "n")]
    folder = f"file://{tmp_path}/archives"
    catalog = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: tuple(r)[1:] for r in read_archives(catalog, folder).collect()}
    digest = lambda x: b32encode(hashlib.sha1(x.encode()).digest()).decode()
    assert found == {
        1: (7, digest("same é"), "response", None),
        3: (7, digest("same é"), "revisit", 1),
        2: (0, digest(""), "response", None),
        5: (0, digest(""), "revisit", 2),
        4: (600_000, digest("z" * 600_000), "response", None),
    }
    place = catalog.where("page_id = 4").first()
    store, path = store_of(folder)
    with store.open_input_file(f"{path}/{place.file}") as source:
        data = read_frame(source, read_seek_table(source)[place.frame])
    assert parse_record(data, place.offset)[1] == b"z" * 600_000


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 16))
    near = np.repeat(base[:1], 40, axis=0) + draw.standard_normal((40, 16)) * 0.1
    vectors = [*base, *near, base[3], base[3] * 2, base[5] + 0.02]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if 0 < i < 60 else 0) for i, v in enumerate(vectors)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min([group[i], *group[link[i]]]) for i in range(len(rows))])
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None, 1.0], 0), (904, rows[0][1], None), (905, [], 0)]
    found = near_vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert [got[i] for i in range(len(rows))] == [(int(link[i].sum()), group[i], group[i] == i) for i in range(len(rows))]
    assert all(got[i] == (0, i, True) for i in range(900, 906)) and len(found) == len(rows) + 6


def test_links_between_groups_of_near_copies_are_found(spark):
    draw = np.random.default_rng(6)
    turn = np.arccos(0.985)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, :2] = 1, (np.cos(turn), np.sin(turn))
    vectors = np.repeat(centres, 12, axis=0) + draw.standard_normal((24, 16)) * 0.004
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert links.min() > 11
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert [(r.n_links, r.component_id) for r in sorted(found)] == [(n, 0) for n in links]
