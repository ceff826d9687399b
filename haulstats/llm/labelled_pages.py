"""A small synthetic training set for the default block classifier.

The pages are modelled on common layouts. The classifier uses word counts, not the words themselves, so templates
use placeholders: ``[+40]`` expands to about 40 article words, and ``[-3]`` to about 3 boilerplate words.
"""

import math
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haulstats.llm.html_blocks import extract_blocks

_LINKS = "<ul><li><a href=/>[-1]</a><li><a href=/>[-2]</a><li><a href=/>[-1]</a><li><a href=/>[-3]</a></ul>"
_TEASERS = "<h3>[-2]</h3><ul><li><a href=/>[-9]</a><li><a href=/>[-14]</a> [-2]<li><a href=/>[-7]</a></ul>"
_COMMENTS = "<h3>[-2]</h3><div><p>[-3]<p>[-45]</div><div><p><a href=/>[-1]</a> [-2]<p>[-90]<p>[-12]</div>"

# Tiny articles can only be identified by markup; the others also by word count and link density.
_TINY_ARTICLES = ("<h1>[+3]</h1><p>[+3]", "<p>[+1]")
_ARTICLES = (
    "<h1>[+9]</h1><p>[+2]<p>[+1]<p>[+140]<p>[+1]<p>[+5]<p>[+2]",
    "<h1>[+4]</h1><p>[+55]<ul><li>[+2]<li>[+3]<li>[+1]</ul><p>[+6]",
    "<h1><a href=/>[+6]</a></h1><p>[+50]<p>[+2] <a href=/>[+4]</a><p>[+30]<p><a href=/>[+3]</a><p>[+20]",
    "<h1>[+8]</h1><p>[+45]<p>[+70]<p>[+30] <a href=/>[+3]</a> [+12]<p>[+24]",
    "<h1>[+5]</h1><p>[+60]<h2>[+3]</h2><p>[+38]<p>[+6]<p>[+110]<blockquote>[+15]</blockquote><p>[+33]",
    "<div><h2>[+6]</h2></div><div>[+200]<br>[+90]</div>",
    "<p>[+28] <a href=/>[+2]</a><p>[+2]<p>[+52]<p>[+18]<p>[+41]<p>[+21]",
    "<h1>[+7]</h1><div>[+64]</div><div>[+22]</div><div>[+130]</div><div>[+9]</div><div>[+48]</div><div>[+75]</div>",
    "<h1>[+6]</h1><section><p>[+90]<p>[+120]<p>[+12]</section><section><h2>[+2]</h2><p>[+50]<p>[+36]</section>",
)

_MARKED_LAYOUTS = (
    f"<header><h1>[-2]</h1><p>[-8]<nav>{_LINKS}</nav></header><article>%s</article><footer>[-30]</footer>",
    f"<nav>{_LINKS}</nav><div class=ad>[-40]</div><main><article>%s</article><section id=comments>{_COMMENTS}"
    f"</section></main><aside><p>[-60]{_TEASERS}</aside><footer>[-6]</footer>",
    f"<div>[-32]</div>{_LINKS}<main><article>%s<div class=promo>[-25]</div><form>[-9]</form><footer>[-4]</footer>"
    f"</article><div>{_COMMENTS}</div></main><div>[-14]</div>",
    f"<div class=cookie-notice>[-35]</div><div id=menu>{_LINKS}</div><div id=content>%s<div class=share>[-2]</div>"
    f"</div><div><h3>[-2]</h3><p>[-28]</div><div class=sidebar>[-120]{_TEASERS}</div><div>[-7]</div>",
    f"<div class=ad>[-70]</div>{_LINKS}<article>%s</article>{_LINKS}<div class=comments><p>[-50]<p>[-1]<p>[-22]</div>",
)
_UNMARKED_LAYOUTS = (
    f"<div>[-2]</div>{_LINKS}<div>%s</div><div>{_TEASERS}</div><div>[-8]</div>",
    f"<table><tr><td>{_LINKS}<td>%s</table><p><a href=/>[-2]</a> [-1] <a href=/>[-1]</a><p>[-6]",
    f"<div><a href=/>[-1]</a> <a href=/>[-2]</a></div><div>[-4]</div>{_LINKS}<div>%s</div>{_LINKS}<div>[-12]</div>",
    f"{_LINKS}<div>%s</div><div id=replies>{_COMMENTS}</div><div>[-4] <a href=/>[-3]</a></div>",
    f"<div>[-16] <a href=/>[-2]</a></div>{_LINKS}<div>[-12]</div><div>%s</div><div>[-10]</div><div>[-14]</div>",
    f"{_LINKS}<div>[-6]</div><div>%s</div><div><h3>[-1]</h3><p>[-15]{_LINKS}</div><div><p>[-9]<p>[-5]</div>",
    "%s",
)
_BARE_PAGES = (
    "[+1]",
    "<p>[+4]",
    "<h1>[+2]</h1><p>[+7]",
    _LINKS,
    f"<h1>[-2]</h1>{_TEASERS}{_LINKS}",
)
_NUM_VARIANTS = 3


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate training pages with columns ``html`` and ``main_blocks`` (the texts of the article's blocks)."""
    templates = [
        *(
            layout % article
            for layout in _MARKED_LAYOUTS
            for article in _TINY_ARTICLES + _ARTICLES
        ),
        *(layout % article for layout in _UNMARKED_LAYOUTS for article in _ARTICLES),
        *_BARE_PAGES,
    ]
    rng = random.Random(0)

    def expand_placeholder(placeholder: re.Match) -> str:
        word_count = math.ceil(int(placeholder[2]) * rng.uniform(0.6, 1.5))
        return " ".join(["main" if placeholder[1] == "+" else "else"] * word_count)

    pages = [
        re.sub(r"\[([+-])(\d+)]", expand_placeholder, template)
        for template in templates * _NUM_VARIANTS
    ]
    main_blocks = [
        [block.text for block in extract_blocks(page) if block.text.startswith("main")]
        for page in pages
    ]
    return spark.createDataFrame(pa.table({"html": pages, "main_blocks": main_blocks}))
