"""Extract text lines from an HTML page and classify them by their markup. Malformed HTML never raises an error."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Role(IntEnum):
    UNMARKED = 0
    IN_ARTICLE = 1
    ARTICLE_PROSE = 2
    FURNITURE = 3


class Line(NamedTuple):
    text: str
    role: Role


# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
SIDE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_TAGS = SIDE_TAGS | {"button", "form", "header", "select"}
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | set(
        "address article body br caption center details div dl fieldset figure hr html main ol section summary table tr ul".split()
    )
)
# ARIA roles and class/ID tokens that indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies foot footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Class names with these prefixes are ignored because they describe an element's state or topic, not its role.
STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>]){_ATTRIBUTES}(?<!/)>
              .*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?|main", re.IGNORECASE
)


@lru_cache(4096)
def _declared_role(tag: str, attributes: str) -> Role:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "itemprop", "role")
    ).split()
    names = [name for name in names if not name.startswith(STATE_PREFIXES)]
    if tag in ("html", "body"):
        return Role.UNMARKED
    if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", "")):
        return Role.FURNITURE
    if any(
        part.lower().rstrip("0123456789") in BOILERPLATE_NAMES
        for name in names
        for part in _NAME_PART.findall(name)
    ):
        return Role.FURNITURE
    return (
        Role.IN_ARTICLE
        if tag in ("article", "main") or any(map(_ARTICLE_NAME.fullmatch, names))
        else Role.UNMARKED
    )


def _resolve_nested_role(parent_role: Role, tag: str, attributes: str) -> Role:
    if tag in BOILERPLATE_TAGS and not (
        tag == "header" and parent_role == Role.IN_ARTICLE
    ):
        return Role.FURNITURE
    role = max(parent_role, _declared_role(tag, attributes))
    return Role.ARTICLE_PROSE if role == Role.IN_ARTICLE and tag in PROSE_TAGS else role


def extract_text_lines(html: str) -> list[Line]:
    """Return one line per block of visible text, with HTML entities decoded and whitespace collapsed.

    Link-only blocks outside article prose are classified as boilerplate (`Role.FURNITURE`).
    """
    lines, fragments, non_link_fragments, line_role = [], [], [], Role.UNMARKED
    tag_stack = []
    role_stack = [Role.UNMARKED]
    open_counts = Counter()

    def flush_line() -> None:
        if text := " ".join("".join(fragments).split()):
            is_link_only = len(non_link_fragments) < len(fragments) and not any(
                map(str.isalnum, "".join(non_link_fragments))
            )
            lines.append(
                Line(
                    text,
                    (
                        Role.FURNITURE
                        if is_link_only and line_role != Role.ARTICLE_PROSE
                        else line_role
                    ),
                )
            )
        fragments.clear()
        non_link_fragments.clear()

    def close_tag(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = tag_stack.pop()
            open_counts[closed_tag] -= 1
            role_stack.pop()

    def reset_ancestor_roles(depth: int) -> None:
        """Clear the boilerplate role from ancestors of the article at `depth`, such as a form or sidebar wrapper."""
        if role_stack[depth + 1] == Role.FURNITURE:
            role_stack[:] = [Role.UNMARKED] * (depth + 1)
            for nested_tag in tag_stack[depth:]:
                role_stack.append(_resolve_nested_role(role_stack[-1], nested_tag, ""))

    found_main_content = False
    tokens = iter([*_MARKUP.split(html), None, "", "br", ""])
    for text, _, closing_slash, tag, attributes in zip(*[tokens] * 5):
        if text:
            if fragments and line_role != role_stack[-1]:
                flush_line()
            fragments.append(unescape(text))
            line_role = role_stack[-1]
            if not open_counts["a"]:
                non_link_fragments.append(fragments[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            if fragments:
                flush_line()
            if not closing_slash and tag != "br" and open_counts["p"]:
                close_tag("p")
        if closing_slash:
            if open_counts[tag]:
                close_tag(tag)
        elif tag not in VOID_TAGS:
            if (
                tag_stack
                and tag_stack[-1] == tag
                and tag in ("a", "dd", "dt", "li", "td", "th")
            ):
                close_tag(tag)
            tag_stack.append(tag)
            open_counts[tag] += 1
            role_stack.append(_resolve_nested_role(role_stack[-1], tag, attributes))
            if not found_main_content and (
                tag == "main" or tag == "h1" and open_counts["article"]
            ):
                if found_main_content := not any(
                    open_counts[side_tag] for side_tag in SIDE_TAGS
                ):
                    reset_ancestor_roles(
                        tag_stack.index("main" if tag == "main" else "article")
                    )
    return lines
