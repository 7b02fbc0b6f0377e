"""Extract the title, text and links of a web page in linear time, even from malformed HTML."""

import html
import re
from typing import NamedTuple

# Elements that begin a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    td th tr ul""".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|template|title)(?![^\s/>])(?P<raw_attributes>{_TAG_BODY_PATTERN})>?
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#\d{100,};?")


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_page(markup: str) -> Page:
    """Parse HTML into one line per block, decoding entities and dropping scripts, styles and comments."""
    title = None
    links = []
    metas = []
    lines = [[]]
    position = 0
    for match in _MARKUP_PATTERN.finditer(markup):
        lines[-1].append(markup[position : match.start()])
        position = match.end()
        raw_tag, raw_attributes, content, closing, tag, attributes = match.groups("")
        tag = (raw_tag or tag).lower()
        if tag in _BLOCK_TAGS:
            lines.append([])
        elif closing:
            continue
        elif tag == "title" and title is None:
            title = _normalise_text(content)
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif name := _LINK_ATTRIBUTES.get(tag):
            if url := _parse_attributes(raw_attributes or attributes).get(name):
                links.append({"path": f"{tag.upper()}@/{name}", "url": url})
    lines[-1].append(markup[position:])
    text = "\n".join(filter(None, (_normalise_text("".join(parts)) for parts in lines)))
    return Page(title, text, links, metas)


def _parse_attributes(source: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
        attributes.setdefault(name.lower(), _unescape("".join(value_groups)))
    return attributes


def _normalise_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric ones first.

    They are not valid code points and can exceed Python's digit limit for integer conversion.
    """
    return (
        html.unescape(_OVERSIZED_ENTITY_PATTERN.sub("�", text)) if "&" in text else text
    )
