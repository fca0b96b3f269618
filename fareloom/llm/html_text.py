"""Extract the readable text, title, meta tags and links from an HTML page in one linear pass."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th
    tr ul""".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_TAG_REST = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?![^\s/>])({_TAG_REST})>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_TAG_REST})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class Page:
    title: str = ""
    text: str = ""
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse an HTML page without raising on malformed input.

    The text excludes scripts, styles and comments, and has one line per block element.
    """
    page = Page()
    leading_text, *tokens = _MARKUP.split(html)
    fragments, breaks = [leading_text], [0]
    open_link, link_start = None, 0
    for raw_tag, raw_attrs, raw_text, tag, attrs, tail_text in zip(*[iter(tokens)] * 6):
        tag = (tag or raw_tag or "").lower()
        if open_link is not None and tag in ("a", "/a"):
            open_link["text"], open_link = (
                _normalize_text("".join(fragments[link_start:])),
                None,
            )
        if tag.lstrip("/") in BLOCK_TAGS:
            breaks.append(len(fragments))
        elif tag in LINK_ATTRIBUTES:
            attribute = LINK_ATTRIBUTES[tag]
            if url := _parse_attributes(attrs or raw_attrs or "").get(attribute):
                page.links.append({"path": f"{tag.upper()}@/{attribute}", "url": url})
                if tag == "a":
                    open_link = page.links[-1]
                    link_start = len(fragments)
        elif tag == "meta":
            page.metas.append(_parse_attributes(attrs))
        elif tag == "title" and not page.title:
            page.title = _normalize_text(raw_text)
        fragments.append(tail_text)
    lines = (
        _normalize_text("".join(fragments[a:b]))
        for a, b in zip(breaks, [*breaks[1:], len(fragments)])
    )
    page.text = "\n".join(filter(None, lines))
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Decode character references; return the text as is if one exceeds Python's digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _parse_attributes(text: str) -> dict[str, str]:
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(text):
        attributes.setdefault(name.lower(), _unescape("".join(values)))
    return attributes
