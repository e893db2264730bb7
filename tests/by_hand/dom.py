"""An element tree built on the standard library's HTML tokenizer."""

import re
from functools import cache
from html.parser import HTMLParser

VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.classes = self.attributes.get("class", "").split()
        self.children = []

    def _descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child._descendants()

    def every(self, tag, token=None, classes=None, containing="", **attributes):
        return [
            node
            for node in self._descendants()
            if isinstance(node, Element)
            and node.tag == tag
            and (token is None or token in node.classes)
            and (classes is None or classes.split() == node.classes)
            and containing in " ".join(node.classes)
            and attributes.items() <= node.attributes.items()
        ]

    def first(self, tag, token=None, **conditions):
        return next(iter(self.every(tag, token, **conditions)), MISSING)

    @property
    def text(self):
        return "".join(node for node in self._descendants() if isinstance(node, str))

    @property
    def fragments(self):
        texts = (node.strip() for node in self._descendants() if isinstance(node, str))
        return [fragment for fragment in texts if fragment]


class MissingElement(Element):
    """Null object returned when no element matches, so that lookups can be chained."""

    text = fragments = None

    def __bool__(self):
        return False


MISSING = MissingElement("")


class _TreeBuilder(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.stack = [Element("")]

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "li"):
            self.handle_endtag(tag)
        element = Element(tag, attrs)
        self.stack[-1].children.append(element)
        if tag not in VOID:
            self.stack.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.stack):
            while self.stack.pop().tag != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.stack[-1].children.append(None)

    handle_decl = handle_comment

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in ("script", "style"):
            return
        if parent.children and isinstance(parent.children[-1], str):
            data = parent.children.pop() + data
        parent.children.append(data)


@cache
def parse(html):
    if html is None:
        return MISSING
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.stack[0]


def strip(text):
    return None if text is None else text.strip()


def squash(text):
    return None if text is None else re.sub("[\t\n\r\xa0]+", " ", text).strip()


def join_with_pipes(items):
    return None if items is None else "|".join(items)


def length_or_none(items):
    return None if items is None else len(items)
