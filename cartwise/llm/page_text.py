"""Main text of web pages, by deducing the template that pages of one host share.

Tokens, which are texts with the element around them, form an equivalence class
if they occur in the same pages of a host.  Classes found in most pages are the
host's template.  Classes nest: one that stands in an element of a certain class
is judged among the pages that have such an element, so the frame of a section
counts as template too.  What lies between the texts of the template are its
slots, and they hold a page's own text.

Elements beside the article (navigation, forms, adverts and the like) are
skipped, but never one that holds the article itself.  Where a page marks its
article, only marked text counts, unless the marks are on short teasers beside
a longer text.  Inside a marked article, text of the template stays, except for
notices such as "Share this".
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import materialize

#: A text of the template stands in this many different pages at least, and in more than half of those with its frame.
LEAST_PAGES = 5
#: Frames in a smaller share of a host's pages are not judged, which bounds the template by the size of a page.
LEAST_SHARE = 0.1
#: How many nested frames around a text are looked at.
FRAMES = 8
#: A host with more than one in so many of all pages is dealt over several tasks.  Fewer hosts than this can be that large.
HOST_SHARES = 1000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>|([^<]++|<)""", re.S
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SKIPPED = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
#: Whole class names, ids and roles of elements beside the article.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comments-section cookie-banner cookie-consent cookie-notice "
    "contentinfo main-menu main-nav nav-menu newsletter-signup page-footer related-articles related-posts share-buttons sharedaddy "
    "side-bar site-footer site-header site-nav social-links social-share widget-area".split()
)
#: Words by which a text of the template is known as no part of the article it stands in.
FURNITURE = re.compile(
    r"\b(share|tweet|subscribe|newsletter|sign up|follow us|advertisement|cookies?|teilen|abonnieren|partager|abonnez|compartir|suscr\w+)\b", re.I
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end by themselves where the next block begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "td", "th", "tr", "h1", "h2", "h3", "h4", "h5", "h6"}


def names_of(attributes: str, kinds: tuple[str, ...] = ("class", "id", "role")) -> set[str]:
    """Whole names in the given attributes of an element."""
    return {name for kind, value in NAMES.findall(attributes) if kind.lower() in kinds for name in value.strip("\"'").lower().split()}


class Page:
    """Pieces of text in page order, with the elements around them that decide whether they count.

    Asides are elements that are skipped unless they hold the article; number 0
    is the page itself.  Marks are ``article`` and ``main`` elements.
    """

    def __init__(self, page: str):
        #: Aside, mark and text of each piece; a piece without text ends a block.
        self.pieces: list[tuple[int, int, str | None]] = []
        self.asides, self.marks = [(0, "")], []
        #: Where in ``pieces`` the frames change, and the classes of the frames from there on.
        self.frames: list[tuple[int, tuple[str, ...]]] = [(0, ())]
        #: Aside and outermost mark of each main heading.
        self.titles: set[tuple[int, int]] = set()
        opened, marked, at = [], [], 0
        containers, depths = [], Counter()
        while match := MARKUP.match(page, at):
            at = match.end()
            closing, name, attributes, text = match.groups()
            aside, mark = opened[-1][2] if opened else 0, marked[-1] if marked else -1
            if text is not None:
                self.pieces.append((aside, mark, text))
                continue
            if name is None:
                continue
            name = name.lower()
            if name in RAW and not closing:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if name == "br":
                self.pieces.append((aside, mark, " "))
            if name in VOID and name != "hr":
                continue
            if name in BLOCKS:
                self.pieces.append((aside, mark, None))
            if name in BLOCKS and name not in OPEN_ENDED and name != "hr":
                if not closing:
                    # Names with digits tell single pages apart, not kinds of frames.
                    names = sorted(x for x in names_of(attributes, ("class",)) if not re.search(r"\d", x)) if attributes else []
                    frames = self.frames[-1][1]
                    containers.append((name, frames))
                    depths[name] += 1
                    if names:
                        self.frames.append((len(self.pieces), (*frames, ".".join(names))[-FRAMES:]))
                elif depths[name]:
                    while True:
                        last, frames = containers.pop()
                        depths[last] -= 1
                        if last == name:
                            break
                    if frames != self.frames[-1][1]:
                        self.frames.append((len(self.pieces), frames))
            ended = False
            for i, entry in enumerate(opened):
                open_ended = entry[0] in OPEN_ENDED and name in BLOCKS
                if entry[0] == name:
                    entry[1] += -1 if closing else 1
                if open_ended or entry[1] == 0:
                    ended = bool(closing) and entry[0] == name
                    del marked[entry[3] :], opened[i:]
                    break
            if ended:
                continue
            if closing:
                if name in ("article", "main") and len(marked) > (opened[-1][3] if opened else 0):
                    marked.pop()
                continue
            kinds = ("class", "role") if name in HEADINGS else ("class", "id", "role")
            names = names_of(attributes, kinds) if attributes else set()
            beside = name in SKIPPED and not (name == "header" and marked)
            if beside or (name not in ("html", "body", "main") and names & SKIPPED_NAMES):
                self.asides.append((opened[-1][2] if opened else 0, name))
                opened.append([name, 1, len(self.asides) - 1, len(marked)])
            if name == "h1":
                self.titles.add((aside, marked[0] if marked else -1))
            if name in ("article", "main"):
                self.marks.append((marked[-1] if marked else -1, opened[-1][2] if opened else 0))
                marked.append(len(self.marks) - 1)

    def blocks(self) -> list[tuple[bool, bool, tuple[str, ...], str]]:
        """Text blocks outside of asides: whether each counts as far as the marks tell, lies in the marked article, its frames and the text."""
        sizes = Counter()
        for aside, mark, text in self.pieces:
            if text:
                sizes[aside, mark] += len(text.strip())
        held = [0] * len(self.asides)
        for (aside, _), size in sizes.items():
            held[aside] += size
        for aside in range(len(held) - 1, 0, -1):
            held[self.asides[aside][0]] += held[aside]
        # A form around most of the page wraps it, so what it holds stands in the element around the form.
        place = [0]
        for aside, (around, name) in enumerate(self.asides[1:], 1):
            place.append(place[around] if name == "form" and 2 * held[aside] > held[0] else aside)
        own, plain = [0] * len(self.marks), 0
        for (aside, mark), size in sizes.items():
            if mark < 0:
                plain += size * (place[aside] == 0)
            elif place[self.marks[mark][1]] == place[aside]:
                own[mark] += size
        for mark in range(len(own) - 1, -1, -1):
            outer, aside = self.marks[mark]
            if outer >= 0 and place[self.marks[outer][1]] == place[aside]:
                own[outer] += own[mark]
        # The longest marked text is the article, unless there is more text without a mark: then marks are on teasers.
        # A short article is known by the only main heading.
        article = outermost = max(range(len(own)), key=own.__getitem__, default=-1)
        while outermost >= 0 and self.marks[outermost][0] >= 0:
            outermost = self.marks[outermost][0]
        titled = {mark for aside, mark in self.titles if mark >= 0 or place[aside] == 0} == {outermost}
        trusted = article >= 0 and own[article] > 0 and (own[article] >= plain or titled)
        shown, around = {0}, self.marks[article][1] if trusted else 0
        while around:
            shown.add(place[around])
            around = self.asides[around][0]
        found, parts, inside, frames = [], [], False, ()
        changes = [*self.frames, (len(self.pieces) + 1, ())]
        change = 0
        for at, (aside, mark, text) in enumerate([*self.pieces, (0, -1, None)]):
            while changes[change + 1][0] <= at:
                change += 1
            if place[aside] not in shown:
                continue
            if text is not None:
                parts.append(text)
                inside, frames = mark >= 0, changes[change][1]
            elif parts:
                block = " ".join(html.unescape("".join(parts)).split())
                if block:
                    found.append((inside or not trusted, inside and trusted, frames, block))
                parts = []
        return found


def hashed(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8"), digest_size=8).digest(), signed=True)


def tokens_of(frames: tuple[str, ...], text: str) -> dict[int, int]:
    """Tokens of a text, one for the whole page and one for each frame around it, with the frame of each."""
    return {hashed(f"{frame}\n{text}"): hashed(frame) for frame in ("", *frames)}


def page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page with text, a hash of all its text and its tokens; a frame is a token of itself."""
    for batch in batches:
        hosts, pages, tokens, frames = [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = Page(page or "").blocks()
            if blocks:
                found = {}
                for *_, around, text in blocks:
                    found |= tokens_of(around, text)
                found |= {frame: frame for frame in set(found.values())}
                hosts.append(host)
                pages.append(hashed("\n".join(text for *_, text in blocks)))
                tokens.append(list(found))
                frames.append(list(found.values()))
        many = pa.list_(pa.int64())
        columns = [pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(tokens, many), pa.array(frames, many)]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "page", "tokens", "frames"])


def page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            shared = set(template or ())
            own = []
            for counts, in_article, frames, text in Page(page).blocks():
                # Articles share headings and phrases of their own, such as "Ingredients".
                template = shared and not (in_article and not FURNITURE.search(text)) and shared & tokens_of(frames, text).keys()
                if counts and not template:
                    own.append(text)
            texts.append("\n\n".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Per host and frame, the classes of tokens that occur in the same pages, with the number of these pages.

    A token's occurrence vector, its set of pages, is told by the number and the
    sum of the pages' hashes, which Spark adds up before it shuffles.  All tokens
    of a class stand in one page, so no class is longer than a page.
    """
    vectors = (
        tokens.groupBy("host", "frame", "token")
        .agg(F.count("*").alias("pages"), F.sum(F.col("page").cast("decimal(38,0)")).alias("vector"))
        .where(f"pages >= {LEAST_PAGES}")
    )
    return vectors.groupBy("host", "frame", "pages", "vector").agg(F.collect_list("token").alias("tokens"))


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host, the tokens of its template: its valid classes, nested in the frames they stand in.

    Pages with the same text count once, and pages without text do not count.
    """
    different = pages.mapInArrow(page_tokens, "host string, page long, tokens array<long>, frames array<long>").dropDuplicates(["host", "page"])
    tokens = different.select("host", "page", F.explode(F.arrays_zip("tokens", "frames")).alias("x"))
    classes = equivalence_classes(tokens.select("host", "page", F.col("x.tokens").alias("token"), F.col("x.frames").alias("frame")))
    # A frame is a token of itself, and its class tells how many pages have it.
    frames = classes.where(F.array_contains("tokens", F.col("frame"))).select("host", "frame", F.col("pages").alias("frame_pages"))
    hosts = frames.where(F.col("frame") == hashed("")).select("host", F.col("frame_pages").alias("all_pages"))
    valid = (
        classes.join(frames, ["host", "frame"])
        .join(hosts, "host")
        .where(f"2 * pages > frame_pages and frame_pages >= {LEAST_SHARE} * all_pages")
    )
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``, one row per input row.

    Blocks stand in page order, joined by an empty line.  Inside a block
    character references are decoded and white space becomes single spaces.  A
    null or empty page, or one without own text, has an empty text.  Pages with
    a null or unreadable url share one nameless host.  Other columns are ignored.
    """
    contents = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"),
    )
    shares = F.ceil(F.count("*") * HOST_SHARES / F.lit(max(1, pages.count()))).cast("int")
    large = F.broadcast(contents.groupBy("host").agg(shares.alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    # Each part of a large host gets a copy of the template.
    templates = host_templates(contents.select("host", "html")).join(large, "host", "left")
    templates = templates.select("host", "template", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    # Stored, templates have a known size: Spark broadcasts them if they are small, and only else shuffles the pages.
    templates = materialize(templates, "page-templates")
    dealt = contents.join(large, "host", "left").withColumn("part", F.pmod(F.hash("page_id", "url"), parts)).drop("parts")
    return dealt.join(templates, ["host", "part"], "left").mapInArrow(page_texts, "page_id long, url string, text string")
