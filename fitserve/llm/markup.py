"""Reading html as it is found: tags, hidden parts and character references.

Broken markup is read as browsers read it, and every character is looked at a bounded number of
times, so pages of any size and kind take time in proportion to their length.
"""

from __future__ import annotations

import re
from html import unescape

# A quote matters only where an attribute's value begins. One that is never closed is taken for
# a part of the value, which then ends with the tag.
_ATTRIBUTES = (r"(?:[\s/]++|[^\s/>][^\s/>=]*+"
               r"(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+))?+)*+")
_END = r"(?:>|\Z)"
_COMMENT = rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+{_END}"

# Groups: the name and the attributes of a start tag, the name of an end tag. Comments and the
# like have none. A tag that the page's end cuts short is a tag.
TAG = re.compile(rf"<([a-zA-Z][^\s/>]*+)({_ATTRIBUTES}){_END}"
                 rf"|</([a-zA-Z][^\s/>]*+){_ATTRIBUTES}{_END}|{_COMMENT}", re.DOTALL)
_UNSEEN = re.compile(rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}{_END}.*?(?:</\1(?=[\s/>])[^>]*+{_END}|\Z)"
                     rf"|</?[a-zA-Z][^\s/>]*+{_ATTRIBUTES}{_END}|{_COMMENT}", re.DOTALL | re.IGNORECASE)
_NUMBER = re.compile(r"&#(?=[0-9])0*+([0-9]{0,8})[0-9]*+")


def end_tag(name: str) -> re.Pattern[str]:
    """Finds the end tag of the element ``name``."""
    return re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+{_END}", re.IGNORECASE)


def decode(text: str) -> str:
    """``text`` with its character references decoded.

    Numbers are cut to eight digits first: longer ones name no character either, and Python
    refuses to read those of several thousand digits.
    """
    if "&" not in text:
        return text
    return unescape(_NUMBER.sub(lambda found: f"&#{found[1] or 0}", text))


def visible_text(html: str) -> str:
    """The words of a page without its markup, scripts and styles."""
    return decode(_UNSEEN.sub(" ", html))
