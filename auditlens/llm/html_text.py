"""Extract visible text, title, meta tags and links from HTML in a single pass, tolerating malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|template)(?=[\s/>])(?P<raw_attributes>[^<>]*+)>
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<tag>/?[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>=]++|=)*+)>
      | <[!?][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Tags that start a new line, and the URL attribute of each tag that references another resource.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th tr ul".split()
)
_URL_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "link": "href",
} | dict.fromkeys(
    ["audio", "embed", "frame", "iframe", "img", "script", "source", "video"], "src"
)


@dataclass
class Page:
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    text: str = ""


def parse_html(html: str) -> Page:
    """Parse HTML into a `Page` with one line of text per block.

    Entities are decoded and whitespace is collapsed. Link URLs are not resolved or normalised.
    """
    page, lines, cursor = Page(), [[]], 0
    anchor, anchor_text = None, []
    for match in _MARKUP_PATTERN.finditer(html):
        if text := html[cursor : match.start()]:
            lines[-1].append(text)
            anchor_text.append(text)
        cursor = match.end()
        tag = (match["tag"] or match["raw"] or "").lower()
        if anchor and tag in ("a", "/a"):
            anchor["text"], anchor = _normalize_text(anchor_text), None
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag == "title" and page.title is None:
            page.title = _normalize_text([match["content"]])
        elif tag == "meta":
            page.metas.append(_parse_attributes(match["attributes"]))
        elif url_attr := _URL_ATTRIBUTES.get(tag):
            if url := _parse_attributes(
                match["attributes"] or match["raw_attributes"] or ""
            ).get(url_attr):
                page.links.append({"path": f"{tag.upper()}@/{url_attr}", "url": url})
                if tag == "a":
                    anchor, anchor_text = page.links[-1], []
    lines[-1].append(html[cursor:])
    page.text = "\n".join(
        filter(None, [page.title, *(_normalize_text(line) for line in lines if line)])
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _normalize_text(fragments: list[str]) -> str:
    return " ".join(unescape("".join(fragments)).split())
