"""Main text of web pages from flat text blocks, classified by a small decision tree.

A page becomes a flat list of text blocks.  Each has its word count and link
density, those of its neighbours, and whether it lies within page furniture or
an element that marks the main text.  A decision tree, trained on the hand-labelled
blocks of :mod:`cairn.llm.labelled_blocks`, picks the blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.labelled_blocks import BLOCKS, COLUMNS
from cairn.sources.tables import read_table

FEATURES = COLUMNS[:-1]

# Elements whose content is never text of the page.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "select", "button", "object", "math"}

# Elements that stay within a block; all others start a new one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}

# Elements that can hold several blocks; their ends matter.
CONTAINERS = {"div", "section", "article", "main", "nav", "aside", "header", "footer", "form", "ul", "ol", "dl", "table",
              "figure", "details", "dialog", "fieldset", "menu", "td", "li"}
FURNITURE = {"nav", "aside", "footer", "form", "dialog", "menu", "fieldset"}
ARTICLE = {"article", "main"}

# Words in class, id and role attributes that give furniture and main text away.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|advert\w*|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|"
    r"disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|"
    r"recommend\w*|related|replies|responses|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article\w*|body-?text|entry|main|post|story)(?:$|[\s_-])", re.I)

# Names such as has-sidebar, layout-no-ads or comments-open tell what a page has or lacks, not what the element is.
_STATES = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*|\S+[_-](?:open|opened|closed|enabled|disabled)(?!\S)", re.I)

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*+>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is furniture, and whether it marks the main text."""
    names = " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)) if attributes else ""
    names = _STATES.sub(" ", names)
    furniture = (name in FURNITURE or name == "header" and not in_article
                 or name not in ARTICLE and bool(names and FURNITURE_NAMES.search(names))
                 or bool(attributes and _HIDDEN.search(attributes)))
    return furniture, name in ARTICLE or not furniture and bool(names and ARTICLE_NAMES.search(names))


def text_blocks(page: str | None) -> list[dict]:
    """The non-empty text blocks of a page in order, with the features of the classifier.

    Character references are decoded and white space becomes single spaces.
    Unclosed elements and comments reach to the end of their parent or the page.
    """
    page = page or ""
    blocks: list[dict] = []
    parts: list[str] = []
    linked: list[str] = []
    open_containers: list[tuple[str, bool, bool]] = []
    link, position, length = False, 0, len(page)

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(html.unescape("".join(linked)).split())
            blocks.append({"text": text, "words": words, "link_density": min(links / words, 1.0),
                           "in_furniture": int(any(c[1] for c in open_containers)),
                           "in_article": int(any(c[2] for c in open_containers))})
        parts.clear()
        linked.clear()

    while position < length:
        tag = _MARKUP.search(page, position)
        text = page[position:tag.start() if tag else length]
        parts.append(text)
        if link:
            linked.append(text + " ")
        if not tag:
            break
        position, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, position)
                position = end.end() if end else length
            continue
        if name in INLINE:
            if name == "a":
                link = not tag[1]
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        link = False
        if name in CONTAINERS:
            if not tag[1]:
                open_containers.append((name, *_marks(name, tag[3], any(c[2] for c in open_containers))))
            elif any(c[0] == name for c in open_containers):
                while open_containers.pop()[0] != name:
                    pass
    close_block()
    outside = {"words": 0, "link_density": 0.0}
    for before, block, after in zip([outside, *blocks], blocks, [*blocks[1:], outside]):
        block |= {"words_before": before["words"], "link_density_before": before["link_density"],
                  "words_after": after["words"], "link_density_after": after["link_density"]}
    return blocks


def page_blocks(page: Column) -> Column:
    """:func:`text_blocks` for a column of pages."""
    @F.pandas_udf("array<struct<text:string," + ",".join(f"{name}:double" for name in FEATURES) + ">>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([text_blocks(one) for one in pages], dtype=object)

    return parse(page)


def article_classifier(spark: SparkSession) -> Callable[[Column], Column]:
    """Train the decision tree on the labelled blocks and return it as a condition on a block struct."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in BLOCKS], COLUMNS)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(labelCol=COLUMNS[-1], maxDepth=5, seed=1).fit(vectors)

    def condition(node, block: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        return F.when(block[FEATURES[split.featureIndex()]] <= split.threshold(),
                      condition(node.leftChild(), block)).otherwise(condition(node.rightChild(), block))

    root = model._call_java("rootNode")
    return lambda block: condition(root, block)


def main_text(blocks: Column, is_article: Callable[[Column], Column]) -> Column:
    """The article's blocks joined by line breaks; empty if there are none."""
    return F.array_join(F.transform(F.filter(blocks, is_article), lambda block: block["text"]), "\n")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page; empty for a page without html."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text(page_blocks(F.col("html")), article_classifier(spark))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
