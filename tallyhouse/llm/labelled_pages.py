"""Synthetic pages in common layouts with labelled main content, for training an extractor.

Use these until you have labelled pages of your own. Each page identifies its sections with semantic
HTML5 elements, descriptive class names, or neither. Some class names are deliberately misleading.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tallyhouse.llm.dom import LABEL_ATTRIBUTE, WORDS_BY_CUE

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'
_TAG_BY_CUE = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside"}
_HIDDEN_ATTRIBUTES = (
    " hidden",
    ' style="display:none"',
    ' aria-hidden="true"',
    ' class="sr-only"',
)
_WRAPPER_CLASSES = (
    "page",
    "row",
    "site-content",
    "main-wrap",
    "with-sidebar",
    "nav-closed",
    "ad-free",
)


def generate_labelled_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame with `count` synthetic pages in its `html` column."""
    page_udf = udf(
        lambda page_id: generate_labelled_page(f"{seed}/{page_id}"),
        "string",
        useArrow=True,
    )
    return spark.range(count, numPartitions=2).select(page_udf("id").alias("html"))


def generate_labelled_page(seed: str) -> str:
    return _PageGenerator(Random(seed)).page()


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choices(["elements", "classes", "bare"], [5, 4, 2])[0]

    def page(self) -> str:
        body = self._plain_body() if self._often(0.15) else self._laid_out_body()
        return (
            f"<html><head></head><body>{body}</body></html>"
            if self._often(0.75)
            else body
        )

    def _plain_body(self) -> str:
        """Generate main content with no container element and little or no boilerplate."""
        tag = self._random.choice(["p", "p", "div", "body"])
        blocks = [f"<h1{_MAIN}>{self._text(5)}</h1>"] * self._often(0.3)
        for _ in range(1 if tag == "body" else self._random.choice([1, 1, 2, 5])):
            blocks.append(f"<{tag}{_MAIN}>{self._paragraph()}</{tag}>")
        return (
            self._some([self._menu], 0.3)
            + "".join(blocks)
            + self._some([self._footer], 0.2)
        )

    def _laid_out_body(self) -> str:
        boilerplate = [self._advert, self._notice, self._form, self._hidden, self._menu]
        trailing_sections = [
            self._comments,
            self._comments,
            self._teasers,
            self._extras,
            *boilerplate,
        ]
        main_column = self._some(boilerplate, 0.1) + self._article() * self._often(0.96)
        main_column += self._some(trailing_sections, 0.2)
        if self._often(0.5):
            main_column = self._wrap(
                main_column, "main" if self._style == "elements" else "div"
            )
        columns = [main_column, self._sidebar() * self._often(0.45)]
        content_area = "".join(self._random.sample(columns, 2))
        if self._style == "bare" and self._often(0.2):
            content_area = f"<table><tr><td>{columns[1]}<td>{columns[0]}</table>"
        header_area = self._some([self._header, self._menu], 0.6) + self._some(
            boilerplate, 0.2
        )
        body = header_area + (
            self._wrap(content_area) if self._often(0.3) else content_area
        )
        body += self._some([self._footer], 0.8) + self._some(boilerplate, 0.08)
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 4])):
            body = self._wrap(body, "form" if self._often(0.05) else "div")
        return body

    def _often(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, builders: list, probability: float) -> str:
        selected = [builder for builder in builders if self._often(probability)]
        return "".join(
            builder() for builder in self._random.sample(selected, len(selected))
        )

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, median_words: int, sigma: float = 0.6) -> str:
        """Generate placeholder text, since no feature depends on the actual words."""
        return " ".join(
            ["lorem"] * int(1 + median_words * self._random.lognormvariate(0, sigma))
        )

    def _link(self, median_words: int = 1) -> str:
        return f'<a href="/">{self._text(median_words)}</a> '

    def _wrap(self, inner_html: str, tag: str = "div") -> str:
        class_name = (
            self._random.choice(_WRAPPER_CLASSES) if self._style != "bare" else "x"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _part(self, cue: str, inner_html: str, tag: str = "div") -> str:
        """Build a boilerplate element whose tag and class follow the page's markup style."""
        class_name = self._random.choice(
            WORDS_BY_CUE[cue].split()
        ) + "-content" * self._often(0.15)
        if self._style == "elements" and cue in _TAG_BY_CUE and self._often(0.75):
            tag = _TAG_BY_CUE[cue]
            class_name = class_name * self._often(0.3)
        elif self._style == "bare" or self._often(0.03):
            class_name = "x"
        return f'<{tag} class="{class_name}"{_NOT_MAIN}>{inner_html}</{tag}>'

    def _blurb(self, median_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._text(median_words, 0.9)
        )

    def _links(self, median_words: int = 1) -> str:
        if self._often(0.3):
            return self._several(lambda: self._link(median_words), 2, 7)
        return f"<ul>{self._several(lambda: f'<li>{self._link(median_words)}</li>', 1, 6)}</ul>"

    def _menu(self) -> str:
        return self._part("menu", self._links() if self._often(0.9) else self._text(4))

    def _header(self) -> str:
        template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        brand = template.format(self._link(2) if self._often(0.5) else self._text(2))
        return self._part(
            "header", brand + self._some([self._menu, lambda: self._blurb(7)], 0.4)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb(12) + self._some([self._links, self._link], 0.35)
        )

    def _sidebar(self) -> str:
        builders = [
            lambda: self._links(4),
            lambda: self._blurb(25),
            self._advert,
            self._teasers,
        ]
        return self._part(
            "side", f"<h3>{self._text(2)}</h3>{self._some(builders, 0.5)}"
        )

    def _teasers(self) -> str:
        tag = "article" if self._style == "elements" else "div"
        teaser = f"<{tag}><h3>{self._link(5)}</h3>{self._blurb(15)}</{tag}>"
        return self._part("side", teaser * self._random.randint(1, 3))

    def _advert(self) -> str:
        return self._part("advert", self._blurb(10) + self._link(3) * self._often(0.4))

    def _extras(self) -> str:
        return self._part("extra", self._links() if self._often(0.6) else self._text(5))

    def _notice(self) -> str:
        if self._often(0.2):
            return self._part("notice", self._text(18), "p")
        action_html = self._random.choice(["<button>ok</button>", self._link(), ""])
        return self._part("notice", self._blurb(18) + action_html)

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(2)}</label><input><button>ok</button>"
            * self._often(0.8)
        )
        dropdown = "<select><option>a<option>b</select>" * self._often(0.2)
        return f"<form{_NOT_MAIN}>{self._blurb(12) * self._often(0.6)}{fields}{dropdown}</form>"

    def _hidden(self) -> str:
        if self._often(0.4):
            return f"<noscript{_NOT_MAIN}>{self._blurb(12)}</noscript>"
        tag = self._random.choice(["div", "p", "span"])
        return f"<{tag}{self._random.choice(_HIDDEN_ATTRIBUTES)}{_NOT_MAIN}>{self._text(15, 1)}</{tag}>"

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "elements" else "div"]
        )
        has_author = self._style == "bare" or self._often(0.6)
        has_class = self._often(0.6)

        def build_comment() -> str:
            inner_html = (
                f"<div>{self._link(2)}</div>" * has_author
                + f"<p>{self._text(30, 0.9)}</p>"
            )
            return (
                self._part("comment", inner_html, tag)
                if has_class
                else f"<{tag}>{inner_html}</{tag}>"
            )

        comments = self._several(build_comment, 1, 5)
        if has_class and self._often(0.2):
            return comments
        heading = f"<h2>{self._text(2)}</h2>" * self._often(0.6)
        return self._part(
            "comment", heading + comments, self._random.choice(["div", "section"])
        )

    def _paragraph(self) -> str:
        text = self._text(self._random.choice([3, 25, 50, 50]), 1)
        if self._often(0.25):
            text += f" {self._link(3)}{self._text(12)}"
        if self._often(0.04):
            text += f"<span{self._random.choice(_HIDDEN_ATTRIBUTES)}{_NOT_MAIN}>lorem</span> {self._text(9)}"
        return text

    def _block(self) -> str:
        if self._often(0.75):
            return f"<p>{self._paragraph()}</p>"
        if self._style != "bare" and self._often(0.35):
            boilerplate = [
                self._advert,
                self._extras,
                self._sidebar,
                self._notice,
                self._form,
            ]
            return self._random.choice([*boilerplate, self._hidden, self._menu])()
        short_text = self._text(4)
        paragraph = self._paragraph()
        return self._random.choice(
            [
                f"<h2>{short_text}</h2>",
                f"<h2>{short_text}</h2>",
                f"<ul><li>{short_text}<li>{self._text(10)}<li>{self._text(6)} {self._link()}</ul>",
                f"<blockquote><p>{paragraph}</p></blockquote>",
                f"<table><tr><th>{short_text}<th>lorem<tr><td>lorem<td>{self._text(3)}</table>",
                f"<figure><img><figcaption>{self._text(8)}</figcaption></figure>",
                f"<section><h2>{short_text}</h2><p>{paragraph}</p><p>{self._paragraph()}</p></section>",
                f"<div>{paragraph}</div>",
                f"<p>{self._link(4)}</p>",
                paragraph,
            ]
        )

    def _article(self) -> str:
        title = f"<h1>{self._text(6)}</h1>" * self._often(0.85)
        if self._style != "bare" and title and self._often(0.25):
            byline = self._some([self._extras], 0.5)
            class_name = self._random.choice(["", "", "entry-header", "head"])
            title = f'<header class="{class_name}">{title}{byline}</header>'
        body = self._several(self._block, 1, self._random.choice([1, 3, 8, 16]))
        if self._often(0.07):
            body = self._several(lambda: f"{self._paragraph()}<br><br>", 2, 6)
        content_classes = WORDS_BY_CUE["content"].split()
        class_name = (
            self._random.choice(content_classes) if self._style != "bare" else "x"
        )
        if self._often(0.25):
            body = f'<div class="{class_name * self._often(0.6)}">{body}</div>'
        if self._style != "bare":
            body += self._some([self._comments, self._footer, self._extras], 0.1)
        tag = "div"
        if self._style == "elements":
            tag = "article" if self._often(0.85) else "main"
            class_name = class_name * self._often(0.3)
        if title.startswith("<h1>") and self._often(0.08):
            return f'<h1{_MAIN}>{title[4:]}<{tag} class="{class_name}"{_MAIN}>{body}</{tag}>'
        class_name += " has-comments" * bool(
            title and self._style != "bare" and self._often(0.05)
        )
        return f'<{tag} class="{class_name}"{_MAIN}>{title}{body}</{tag}>'
