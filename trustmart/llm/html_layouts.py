"""Generate synthetic HTML pages with varied layouts, so a labeller does not overfit to one crawl's templates."""

import html
import random
import re
from collections.abc import Sequence

# Alternative templates for each page component. {name} expands to another component, and {name*} repeats it.
TEMPLATES = {
    "page": [
        "<html><body>{top*}{middle}{bottom*}</body></html>",
        "<body><div>{top*}{middle}{bottom*}</div></body>",
    ],
    "middle": [
        "<article>{story}</article>{after*}",
        "<main><article>{story}</article>{after*}</main>",
        "<div class='row'>{side}<div class='col'><article>{story}{after}</article></div></div>",
        "<article>{story}{after}{after}</article>",
        "<main>{story}{after}</main>{after}",
        "<div id='content'><div class='post'>{story}</div>{after*}</div>",
        "<table><tr><td>{menu}</td><td class='content'>{story}</td></tr></table>",
    ],
    "story": [
        "<h1>{title}</h1>{passage*}{passage*}",
        "<header><h1>{title}</h1></header>{passage*}",
        "{passage*}",
    ],
    "passage": [
        "{paragraph}",
        "{paragraph*}",
        "{paragraph*}{advert}{paragraph}",
        "{heading}{paragraph*}",
        "<section>{heading}{paragraph*}</section>",
        "<div class='{word}'>{text}</div>",
        "{paragraph}{insert}",
    ],
    "paragraph": [
        "<p>{text}</p>",
        "<p>{text}</p>",
        "<p>{text} {link} {title}</p>",
        "<p class='{word}'>{title}</p>",
    ],
    "heading": [
        f"<h{level}>{{{length}}}</h{level}>"
        for level in (2, 2, 3, 3, 4, 5)
        for length in ("title", "word")
    ],
    "insert": [
        "<ul>{point*}</ul>",
        "<ol>{point*}</ol>",
        "<blockquote>{text}</blockquote>",
        "<blockquote>{paragraph}</blockquote>",
        "<pre>{text}</pre>",
        "<figure><img><figcaption>{title}</figcaption></figure>",
        "<table><tr><th>{word}<th>{word}<tr><td>{title}<td>{word}</table>",
        "<dl><dt>{word}<dd>{title}</dl>",
    ],
    "point": ["<li>{title}</li>", "<li>{text}</li>"],
    "top": [
        "",
        "{menu}",
        "{notice}",
        "{advert}",
        "<header><h1>{link}</h1><p>{title}</p>{menu}</header>",
    ],
    "after": ["", "", "{side}", "{comments}", "{advert}", "{form}"],
    "bottom": [
        "",
        "{notice}",
        "<footer>{legal}</footer>",
        "<div id='footer'>{menu}<p>{legal}</p></div>",
    ],
    "menu": [
        "<nav><ul>{item*}{item*}</ul></nav>",
        "<div class='menu'>{link*}</div>",
        "<ul id='nav'>{item*}</ul>",
    ],
    "item": ["<li>{link}</li>"],
    "link": ["<a>{word}</a> ", "<a>{word}</a> ", "<a>{title}</a> "],
    "side": [
        "<aside>{heading}<ul>{item*}</ul></aside>",
        "<aside>{passage}</aside>",
        "<div class='sidebar'>{heading}<article><h3>{link}</h3>{paragraph}</article></div>",
        "<div class='share'>Share this: {link*}</div>",
    ],
    "advert": [
        "<div class='ad'>{title}</div>",
        "<div class='ad'>{text}</div>",
        "<p class='promo'>Sponsored {link}</p>",
    ],
    "notice": [
        "<div class='cookie'><p>We use cookies. {title}</p><button>Accept</button></div>",
        "<div role='alert'>{text}</div>",
        "<p hidden>{text}</p>",
    ],
    "form": [
        "<form><p>Subscribe to our newsletter</p><button>Sign up</button></form>",
        "<form>{title}<input></form>",
    ],
    "comments": [
        "<section id='comments'>{heading}{comment*}</section>",
        "<div id='comments'><h2>Comments</h2>{comment*}</div>",
        "<ol class='replies'>{point*}</ol>",
        "<div>{comment*}</div>",
    ],
    "comment": [
        "<div class='comment'><div>{link} wrote:</div>{paragraph}<div><a>Reply</a></div></div>",
        "<article class='comment'>{paragraph}<footer>{word}</footer></article>",
        "<p class='comment'>{text}</p>",
    ],
    "legal": [
        "&copy; {word} {title}",
        "Copyright {word}. All rights reserved.",
        "<a>Privacy</a> <a>Terms</a>",
        "{text}",
    ],
}

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(\*?)\}")
_MAX_REPEATS = 3


def generate_page(sentences: Sequence[str], rng: random.Random) -> str:
    """Generate a random page from ``sentences``, with markup that distinguishes the article from boilerplate."""

    def render(name: str) -> str:
        if name in TEMPLATES:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, rng.choice(TEMPLATES[name])
            )
        max_words = {"word": 1, "title": rng.randint(2, 10), "text": None}[name]
        return html.escape(" ".join(rng.choice(sentences).split()[:max_words]))

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            render(match[1])
            for _ in range(rng.randint(1, _MAX_REPEATS) if match[2] else 1)
        )

    return render("page")
