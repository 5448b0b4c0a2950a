"""Synthetic websites for the tests. Each has a random layout, and every page comes with its expected article text."""

from __future__ import annotations

import random

from tests.llm.made_up import generate_text

LAYOUT_OPTIONS = {
    "names": ["tags", "classes", "meaningless", "none"],
    "title": ["h1", "h2", "above", "missing"],
    "paragraph": ["p", "p", "div"],
    "body": ["flat", "boxed", "sections"],
    "comments": ["none", "beside", "within"],
    "advert": ["none", "outside", "within"],
    "sidebar": ["none", "before", "after"],
}
_SEMANTIC_TAGS = {
    "post": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class SyntheticSite:
    """A site whose ``layout`` has a seeded random value for each of :data:`LAYOUT_OPTIONS`, unless overridden."""

    def __init__(self, seed: int, **overrides: str):
        rng, self.seed = random.Random(seed), seed
        self.layout = {
            name: rng.choice(options) for name, options in LAYOUT_OPTIONS.items()
        } | overrides

    def _box(self, role: str, *children: str) -> str:
        naming_style = self.layout["names"]
        inner_html = "".join(children)
        if naming_style == "tags" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        class_name = (
            generate_text(f"{self.seed}{role}", 1)
            if naming_style == "meaningless"
            else role
        )
        return (
            f"<div>{inner_html}</div>"
            if naming_style == "none"
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    def _blocks(self, rng: random.Random) -> list[tuple[str, list[str]]]:
        def random_text(min_words: int, max_words: int) -> str:
            return generate_text(rng.random(), rng.randint(min_words, max_words))

        blocks, tag = [], self.layout["paragraph"]
        for _ in range(rng.randint(1, 7)):
            extra_tag = (
                rng.choice(["", "", "", "h3", "ul", "blockquote"]) if blocks else ""
            )
            if extra_tag == "ul":
                items = [random_text(3, 12) for _ in range(3)]
                blocks.append((f"<ul><li>{'<li>'.join(items)}</ul>", items))
            elif extra_tag:
                blocks.append(
                    (
                        f"<{extra_tag}>{(line := random_text(3, 9))}</{extra_tag}>",
                        [line],
                    )
                )
            prefix = random_text(4, 40)
            link = random_text(1, 3)
            suffix = random_text(4, 40)
            blocks.append(
                (
                    f'<{tag}>{prefix} <a href="/x">{link}</a> {suffix}</{tag}>',
                    [f"{prefix} {link} {suffix}"],
                )
            )
        return blocks

    def page(self, page_number: int) -> tuple[str, str]:
        """Return a page's HTML and its expected article text."""
        rng = random.Random(f"{self.seed}/{page_number}")
        layout = self.layout
        wrap = self._box

        def random_text(n_words: int) -> str:
            return generate_text(rng.random(), n_words)

        def render_links(n_links: int) -> str:
            return (
                "<ul>"
                + "".join(
                    f'<li><a href="/y">{random_text(3)}</a>' for _ in range(n_links)
                )
                + "</ul>"
            )

        def include_if(option: str, value: str, markup: str) -> str:
            return markup if layout[option] == value else ""

        title, blocks = random_text(6), self._blocks(rng)
        advert = wrap(
            "advert", f"<p>{generate_text(f'advert{rng.randrange(4)}', 12)}</p>"
        )
        fragments = [markup for markup, _ in blocks]
        sections = "".join(fragments[:2]), "".join(fragments[2:])
        if layout["body"] == "sections":
            sections = [section and wrap("part", section) for section in sections]
        body = include_if("advert", "within", advert).join(sections)
        body = wrap("text", body) if layout["body"] == "boxed" else body
        comment_blocks = (
            wrap(
                "comment",
                wrap("author", random_text(2)),
                f"<p>{random_text(rng.randint(10, 70))}</p>",
            )
            for _ in range(rng.randint(0, 8))
        )
        comments = wrap("comments", "<h3>What readers say</h3>", *comment_blocks)
        teasers = (
            wrap(
                "teaser",
                f'<h4><a href="/z">{random_text(5)}</a></h4><p>{random_text(20)}</p>',
            )
            for _ in range(3)
        )
        sidebar = wrap("sidebar", "<h3>More from us</h3>", *teasers, render_links(4))
        headline = include_if("title", "h1", f"<h1>{title}</h1>") + include_if(
            "title", "h2", f"<h2>{title}</h2>"
        )
        main_column = wrap(
            "column",
            include_if("title", "above", wrap("title", f"<h1>{title}</h1>")),
            wrap("post", headline, body, include_if("comments", "within", comments)),
            include_if("comments", "beside", comments),
        )
        markup = (
            f"<html><head><title>{title} | The site</title></head><body>"
            + wrap("header", "<p>The site</p>", wrap("menu", render_links(6)))
            + wrap(
                "notice",
                "<p>This site would like to keep a few cookies in your browser.</p>",
            )
            + include_if("advert", "outside", advert)
            + wrap(
                "page",
                include_if("sidebar", "before", sidebar),
                main_column,
                include_if("sidebar", "after", sidebar),
            )
            + wrap(
                "footer",
                f"<p>All rights reserved</p><p>{random_text(6)}</p>",
                render_links(3),
            )
        )
        lines = [title] * (layout["title"] != "missing") + [
            line for _, block_lines in blocks for line in block_lines
        ]
        return markup, "\n".join(lines)
