"""Readable main text of an HTML page, as an Arrow-batched pandas UDF.

HTML needs a tolerant parser, which Spark lacks; the standard-library parser runs once
per page inside the UDF, on batches that Spark distributes like any other column work.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKIP = {"script", "style", "nav", "header", "footer", "aside", "iframe"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ENDS_PARAGRAPH = TEXT_TAGS | {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "header", "hr",
                              "main", "nav", "ol", "pre", "section", "table", "ul"}
CONTAINERS = ("main", "article", "body")


class _MainText(HTMLParser):
    """Collects text of p/h1-h6 elements per container, outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.skip = 0
        self.text_depth = 0
        self.parts = {c: [] for c in CONTAINERS}
        self.seen = set()
        self.current: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH and "p" in self.stack:
            self.handle_endtag("p")  # the end tag of a paragraph may be left out
        if tag in VOID:
            return
        self.stack.append(tag)
        if tag in CONTAINERS:
            self.seen.add(tag)
        if tag in SKIP:
            self.skip += 1
        if tag in TEXT_TAGS and not self.skip:
            self.text_depth += 1
            self.current = []

    def handle_endtag(self, tag):
        if tag in VOID or tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in SKIP:
                self.skip -= 1
            if top in TEXT_TAGS and self.text_depth and not self.skip:
                self.text_depth -= 1
                piece = " ".join("".join(self.current).split())
                if piece:
                    for c in CONTAINERS:
                        if c in self.stack:
                            self.parts[c].append(piece)
                self.current = []
            if top == tag:
                break

    def handle_data(self, data):
        if self.text_depth and not self.skip:
            self.current.append(data)

    def result(self) -> str:
        while self.stack:
            self.handle_endtag(self.stack[-1])
        for c in CONTAINERS:
            if self.parts[c]:
                return "\n".join(self.parts[c])
        return ""


def main_text_of(html: str | None) -> str | None:
    if html is None:
        return None
    p = _MainText()
    try:
        p.feed(html)
        p.close()
    except Exception:
        return None
    return p.result()


@F.pandas_udf(T.StringType())
def main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text_of)
