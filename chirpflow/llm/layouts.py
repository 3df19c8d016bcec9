"""Generated web pages of known content, to train the choice of article blocks.

All pages are invented. An attribute ``data-part`` marks where the article is
(main) and what does not belong to it (other), also inside the article.
"""

from __future__ import annotations

import random

#: Other parts of a page: the tags and names they go by.
OTHERS = {
    "menu": (["nav", "div", "ul", "header"], ["menu", "nav", "navbar", "main-menu", "breadcrumbs", ""]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "top", ""]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", ""]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "rail", "side", "related"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo", "banner"]),
    "notice": (["div", "section", "dialog"], ["cookie-notice", "consent", "alert", "gdpr", "popup", "notice"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "discussion", "replies", "respond"]),
    "form": (["form", "div"], ["newsletter", "search-form", "login", "subscribe", "signup", ""]),
    "share": (["div", "ul"], ["share", "social", "tags", "related"]),
}
MAINS = (["article", "article", "main", "div", "section"], ["", "content", "post", "article-body", "entry-content", "story", "main", "text"])


def _sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices("abcdeilmnorstuéü", k=rng.randrange(1, 9))) for _ in range(max(words, 1)))
    return text.capitalize() + rng.choice([".", ".", ",", "?"])


def _attributes(rng: random.Random, name: str, part: str) -> str:
    names = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"{names} data-part={part}"


def _other(rng: random.Random, kind: str) -> str:
    tags, names = OTHERS[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    if tag == "div" and not name:
        tag = {"menu": "nav", "header": "header", "footer": "footer", "form": "form"}[kind]
    link = lambda: f'<a href="/x">{_sentence(rng, rng.randrange(1, 4))}</a>'
    if kind in ("menu", "share") or kind == "sidebar" and rng.random() < 0.5:
        inside = "".join(f"<li>{link()}</li>" for _ in range(rng.randrange(2, 9)))
        inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>"
    elif kind == "comments":
        item = "li" if tag == "ol" else "div"
        inside = "".join(f"<{item}><p>{_sentence(rng, rng.randrange(3, 60))}</p></{item}>" for _ in range(rng.randrange(1, 8)))
    elif kind == "form":
        inside = f"<p>{_sentence(rng, rng.randrange(2, 12))}</p><label>{_sentence(rng, 2)}</label><input name=q><button>Go</button>"
    else:
        text = _sentence(rng, rng.randrange(2, 30))
        inside = rng.choice([text, f"<p>{text}</p>", f"{text} {link()}", f"<p>{text}</p><p>{link()}</p>", f"<h3>{_sentence(rng, 3)}</h3><p>{text}</p>"])
    return f"<{tag}{_attributes(rng, name, 'other')}>{inside}</{tag}>"


def _article(rng: random.Random) -> str:
    tag, name = rng.choice(MAINS[0]), rng.choice(MAINS[1])
    name = name or ("content" if tag in ("div", "section") else "")
    title = f"<h1>{_sentence(rng, rng.randrange(1, 12))}</h1>"
    parts = [title if rng.random() < 0.7 else f"<header>{title}</header>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 13])):
        size = rng.choice([1, 3, 12, 40, 120])
        text = _sentence(rng, size)
        if rng.random() < 0.15:
            text += f' <a href="/y">{_sentence(rng, 2)}</a> {_sentence(rng, 5)}'
        kind = rng.choice(["p"] * 12 + ["h2", "ul", "blockquote", "table", "pre", "figure", "div", "bare"])
        items = [_sentence(rng, rng.randrange(1, 12)) for _ in range(rng.randrange(1, 6))]
        parts.append({
            "ul": "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", "table": "<table>" + "".join(f"<tr><td>{x}</td><td>{size}</td></tr>" for x in items) + "</table>",
            "figure": f"<figure><img src=x><figcaption>{items[0]}</figcaption></figure>", "blockquote": f"<blockquote><p>{text}</p></blockquote>", "bare": text,
        }.get(kind, f"<{kind}>{text}</{kind}>"))
    for kind in ("advert", "share", "form", "comments"):
        if rng.random() < 0.15:
            parts.insert(rng.randrange(1, len(parts) + 1) if kind != "comments" else len(parts), _other(rng, kind))
    return f"<{tag}{_attributes(rng, name, 'main')}>{''.join(parts)}</{tag}>"


def generated_page(rng: random.Random) -> str:
    """One page: an article among some other parts, with or without wrappers around them; on some, the body itself is the article."""
    above = [_other(rng, k) for k in ("notice", "header", "menu", "advert") if rng.random() < 0.6]
    below = [_other(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5]
    middle = _article(rng)
    if rng.random() < 0.1:
        inside = middle[middle.index(">") + 1:middle.rindex("<")]
        return f"<html><body data-part=main>{''.join(above[:1])}{inside}{''.join(below[-1:])}</body></html>"
    for _ in range(rng.randrange(0, 3)):
        if below and rng.random() < 0.5:
            middle += below.pop(0)
        middle = f'<div class="{rng.choice(["wrap", "page", "container", "row", "layout"])}">{middle}</div>'
    return f"<!DOCTYPE html><html><head><title>x</title></head><body>{''.join(above)}{middle}{''.join(below)}</body></html>"
