"""Split a web page into flat text blocks and extract numeric features for each block."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NO_HEADING = 7
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_TAGS = frozenset("dd dt li option td th tr".split())
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Tags and class, id or role keywords that identify the sections of a page.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share side sidebar social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = frozenset("content main".split())

# Modifier classes such as ``has-sidebar`` describe an element's context, not its own role.
DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Comment section titles in English, German, French and Spanish.
COMMENTS_TITLE = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

MIN_CONTENT_SHARE = 0.2

# A comment count before the first paragraph this long is part of the byline, not a section title.
PARAGRAPH_WORDS = 20

FEATURES = (
    "margin",
    "standing",
    "link_density",
    "words",
    "is_heading",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)


class Zone(IntEnum):
    """The type of a page region, inferred from its markup."""

    UNSEEN = -3
    MARGIN = -2
    # Boilerplate, except for any nested article: some sites wrap the whole page in a form.
    WRAPPER = -1
    PLAIN = 0
    CONTENT = 1
    ARTICLE = 2


class Block(NamedTuple):
    """The visible text between two block-level tags.

    ``level`` is the heading level, or ``NO_HEADING``. ``shared_depth`` and ``shared_tag``
    describe the lowest common ancestor of this block and the previous one.
    """

    text: str
    words: int
    link_density: float
    zone: Zone
    level: int
    shared_depth: int
    shared_tag: str

    @property
    def is_heading(self) -> bool:
        return self.level != NO_HEADING


def split_blocks(html: str | None) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a feature vector for each block, in ``FEATURES`` order.

    ``standing`` is 1 inside the page's marked content zone, -1 outside it, and 0 if the page has
    no such zone.
    """
    blocks = _mark_comments(blocks)
    content_zone = _content_zone(blocks)
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = []
    for block, prev_stats, next_stats in zip(blocks, stats, stats[2:]):
        zone_score = (
            0 if content_zone == Zone.PLAIN else 1 if block.zone >= content_zone else -1
        )
        features = (
            block.zone < Zone.PLAIN,
            zone_score,
            block.link_density,
            block.words,
            block.is_heading,
        )
        rows.append((*features, *prev_stats, *next_stats))
    return rows


def _mark_comments(blocks: list[Block]) -> list[Block]:
    """Assign ``Zone.MARGIN`` to comment sections that are identifiable only by their title.

    Article blocks are never reclassified, since an article may have a section about comments.
    """
    result, end, after_prose = [], 0, False
    for index, block in enumerate(blocks):
        if index >= end and block.zone >= Zone.PLAIN and block.link_density < 0.5:
            if (
                after_prose
                and block.zone < Zone.ARTICLE
                and COMMENTS_TITLE.fullmatch(block.text)
            ):
                end = _comments_end(blocks, index)
            after_prose |= block.words >= PARAGRAPH_WORDS
        is_comment = index < end and block.zone != Zone.ARTICLE
        result.append(block._replace(zone=Zone.MARGIN) if is_comment else block)
    return result


def _comments_end(blocks: list[Block], start: int) -> int:
    """Return the exclusive end index of the comment section whose title is at ``start``.

    The section ends with the title's container, or at the next heading of the same or a higher
    level. A table cell with sibling cells is treated as a label and does not start a section.
    """
    title = blocks[start]
    if not title.is_heading and any(
        b.shared_tag == "tr" for b in blocks[start : start + 2]
    ):
        return start
    depth = max(_depth_shared_with_text(blocks, start, step) for step in (-1, 1))
    for index in range(start + 1, len(blocks)):
        block = blocks[index]
        is_next_section = block.is_heading and block.level <= title.level
        if block.shared_depth < depth or (
            is_next_section and block.zone != Zone.MARGIN
        ):
            return index
    return len(blocks)


def _depth_shared_with_text(blocks: list[Block], index: int, step: int) -> int:
    """Return the depth of the lowest common ancestor of a block and the nearest non-link text.

    Search in the direction of ``step``, skipping elements that only wrap a title and any links.
    """
    depths = []
    while 0 <= index + step < len(blocks):
        depths.append(blocks[max(index, index + step)].shared_depth)
        index += step
        if blocks[index].link_density < 0.5:
            return min(depths)
    return 0


def _content_zone(blocks: list[Block]) -> Zone:
    """Return the most specific zone with a heading or enough of the prose to rule out a teaser."""
    prose = [
        block
        for block in blocks
        if block.zone >= Zone.PLAIN and block.link_density < 0.5
    ]
    total_words = sum(block.words for block in prose)
    for zone in (Zone.ARTICLE, Zone.CONTENT):
        in_zone = [block for block in prose if block.zone >= zone]
        n_words = sum(block.words for block in in_zone)
        if n_words > MIN_CONTENT_SHARE * total_words or any(
            block.is_heading for block in in_zone
        ):
            return zone
    return Zone.PLAIN


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in NON_TEXT_TAGS:
        return Zone.UNSEEN
    words = set()
    if attributes and tag not in ("html", "body"):
        if "hidden" in attributes or HIDDEN_STYLE.search(attributes.get("style") or ""):
            return Zone.UNSEEN
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        words = {
            word.lower() for word in NAME_WORD.findall(DESCRIPTIVE_NAME.sub("", names))
        }
    if tag == "main":
        return max(parent_zone, Zone.CONTENT)
    if parent_zone == Zone.MARGIN or tag in BOILERPLATE_TAGS:
        return Zone.MARGIN
    if words & BOILERPLATE_WORDS:
        return Zone.WRAPPER if "content" in words else Zone.MARGIN
    if tag == "form" or (
        parent_zone < Zone.CONTENT and (tag == "header" or "header" in words)
    ):
        return Zone.WRAPPER
    if tag == "article" or (words & ARTICLE_WORDS and tag in ("div", "section", "td")):
        return Zone.ARTICLE
    return max(parent_zone, Zone.CONTENT) if words & CONTENT_WORDS else parent_zone


class _BlockParser(HTMLParser):
    """Single-pass parser that infers missing end tags and ignores unmatched ones."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [("", Zone.PLAIN)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._letters = Counter()
        self._link_letters = 0
        self._depth_since_text = 1
        self._shared = (1, "")

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._leave("p")
        if tag == "a" or (tag in SIBLING_TAGS and self._path[-1][0] == tag):
            self._leave(tag)
        if tag not in VOID_TAGS:
            self._path.append(
                (tag, _classify_zone(tag, dict(attrs), self._path[-1][1]))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        self._leave(tag)

    def handle_data(self, data):
        zone = self._path[-1][1]
        if zone != Zone.UNSEEN:
            n_chars = len(data.strip())
            if n_chars:
                if not self._letters.total():
                    depth = self._depth_since_text
                    self._shared = depth, self._path[depth - 1][0]
                self._depth_since_text = len(self._path)
            self._pieces.append(data)
            self._letters[zone] += n_chars
            self._link_letters += n_chars if self._open["a"] else 0

    def parse_marked_section(self, i, report=1):
        # Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error on it.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a truncated trailing tag or comment so that it is not emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _leave(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._path.pop()[0]] -= 1
        self._depth_since_text = min(self._depth_since_text, len(self._path))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            zone = max(self._letters, key=self._letters.get)
            density = self._link_letters / self._letters.total()
            levels = (int(tag[1]) for tag in filter(self._open.get, HEADINGS))
            markup = zone, min(levels, default=NO_HEADING), *self._shared
            self.blocks.append(Block(" ".join(words), len(words), density, *markup))
        self._pieces.clear()
        self._letters.clear()
        self._link_letters = 0
