"""Made-up web pages whose main text is known, to teach what an article's surroundings look like.

Each page draws a layout: how its article is wrapped, which menus, notices, adverts, forms, side
columns, reader comments and footers stand around or inside it, and whether their markup names
their role. Words are random syllables, so that only phrases typical of such parts tell anything.
"""

from __future__ import annotations

import random

# Words in class, id and role attributes that name a part of a page.
ROLES = {
    "main": ["article", "blog", "body", "content", "entry", "main", "post", "story", "text"],
    "menu": ["breadcrumb", "link", "menu", "nav", "navbar", "navigation", "pager", "pagination", "sitemap", "skip", "toolbar"],
    "header": ["banner", "branding", "header", "logo", "masthead", "top", "topbar"],
    "footer": ["bottom", "colophon", "contentinfo", "copyright", "footer", "imprint", "legal"],
    "side": ["aside", "complementary", "popular", "rail", "recommended", "related", "secondary", "sidebar", "teaser", "trending", "widget"],
    "notice": ["alert", "consent", "cookie", "disclaimer", "gdpr", "message", "modal", "notice", "notification", "overlay", "popup", "privacy"],
    "advert": ["ad", "advert", "advertisement", "advertising", "banner", "promo", "promotion", "sponsor", "sponsored"],
    "form": ["contact", "form", "login", "newsletter", "search", "signup", "subscribe", "subscription"],
    "comments": ["comment", "discussion", "disqus", "feedback", "reader", "replies", "reply", "respond", "response"],
    "share": ["follow", "share", "sharing", "social"],
}
# Elements that fit each part; most pages use plain divisions.
ELEMENTS = {
    "main": ["article", "main", "section"], "menu": ["nav"], "header": ["header"], "footer": ["footer"], "side": ["aside"],
    "notice": ["div", "section", "aside"], "advert": ["div", "aside"], "form": ["form", "div"], "comments": ["section", "div"], "share": ["div"],
}
# Typical phrases of the parts around an article.
PHRASES = {
    "menu": ["Home", "About us", "Contact", "Next", "Previous", "Skip to content", "Startseite", "Accueil", "Inicio", "Log in"],
    "header": ["Welcome to {}", "{} News", "Your daily {}"],
    "footer": ["© 2024 {}", "© {} · {}", "Copyright {}. All rights reserved.", "Privacy policy", "Terms of use", "Impressum", "Mentions légales", "Contact us"],
    "side": ["Related articles", "Most read", "Popular posts", "More from {}", "Read more", "Recent posts", "See also"],
    "notice": ["We use cookies to improve your experience.", "This site uses cookies. By continuing you accept our {} policy.", "Accept all cookies", "Diese Seite verwendet Cookies."],
    "advert": ["Advertisement", "Sponsored", "Buy {} now!", "Save 50% on {} today", "Anzeige", "Publicité"],
    "form": ["Subscribe to our newsletter", "Your email address", "Sign up", "Search", "Enter your name", "Send"],
    "comments": ["3 comments", "Leave a reply", "Comments", "{} says:", "Reply", "Posted by {}", "Kommentare"],
    "share": ["Share this", "Tweet", "Follow us on {}", "Share on {}", "Print"],
}
ONSETS = list("bcdfghjklmnprstvwz") + ["", "", "ch", "sch", "th", "tr", "qu", "ñ", "中", "の"]
VOWELS = list("aeiouaeioyäöüéèôí") + ["ou", "ea", "ión"]
CODAS = ["", "", "", "n", "r", "s", "t", "ng", "nd"]
WORDS = sorted({word for words in ROLES.values() for word in words})


class Writer:
    """Writes one page; ``labels`` tells for each leaf block in order whether it belongs to the main text."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)
        self.out: list[str] = []
        self.labels: list[bool] = []
        self.named = self.r.random() < 0.8  # whether this page's markup names its parts
        self.closed = self.r.random() < 0.7  # whether it closes its paragraphs

    def word(self) -> str:
        return "".join(self.r.choice(part) for _ in range(self.r.choice([2, 2, 3])) for part in (ONSETS, VOWELS, CODAS))

    def sentence(self, most: int = 25) -> str:
        words = " ".join(self.word() for _ in range(self.r.randint(1, self.r.choice([3, most, most]))))
        return words.capitalize() + self.r.choice([".", ".", ".", "?", "!", ""])

    def prose(self) -> str:
        return " ".join(self.sentence() for _ in range(self.r.choice([1, 1, 2, 4, 8])))

    def phrase(self, part: str) -> str:
        return self.r.choice(PHRASES[part]).replace("{}", self.word().capitalize())

    def leaf(self, tag: str, text: str, main: bool, linked: bool = False) -> None:
        if linked:
            text = f'<a href="/{self.r.random()}">{text}</a>'
        elif self.r.random() < 0.1:
            text = f"<b>{text}" + self.r.choice(["</b>", "<br>"])
        end = "" if tag in ("p", "li") and not self.closed else f"</{tag}>"
        self.out.append(f"<{tag}>{text}{end}" if tag else f" {text} ")
        self.labels.append(main)

    def open(self, part: str) -> str:
        tag = self.r.choice(ELEMENTS[part]) if self.r.random() < 0.5 else "div"
        name = ""
        if self.named and self.r.random() < (0.97 if tag in ("div", "section") else 0.5):
            words = self.r.sample(ROLES[part], self.r.choice([1, 1, 2]))
            name = f' {self.r.choice(["class", "class", "id"])}="{self.r.choice(["-", "_", " ", ""]).join(words)}"'
        self.out.append(f"<{tag}{name}>")
        return f"</{tag}>"

    def around(self, part: str) -> None:
        """One part that is not main text."""
        end = self.open(part)
        if part in ("menu", "share", "side") and self.r.random() < 0.8:
            if part == "side" and self.r.random() < 0.7:
                self.leaf(self.r.choice(["h2", "h3", "h4", "p"]), self.phrase(part), False)
            self.out.append("<ul>")
            for _ in range(self.r.randint(2, 8)):
                self.leaf("li", self.phrase(part) if self.r.random() < 0.3 else self.sentence(6 if part == "side" else 2).strip("."), False, self.r.random() < 0.9)
            self.out.append("</ul>")
        elif part == "comments":
            self.leaf("h3", self.phrase(part), False)
            inner = self.r.choice(["div", "li", "article", "p"] if self.named else ["div", "li", "p"])
            for _ in range(self.r.randint(1, 5)):
                if inner != "p":
                    self.out.append(f'<{inner} class="{self.r.choice(ROLES[part])}">' if self.named else f"<{inner}>")
                if self.r.random() < 0.6:
                    self.leaf(self.r.choice(["span", "div", "h4", "p"]) if inner != "p" else "p", self.phrase(part), False)
                    self.out.append("<div></div>")
                self.leaf("p", self.prose(), False)
                if inner != "p":
                    self.out.append(f"</{inner}>")
        else:
            for _ in range(self.r.choice([1, 1, 2, 3])):
                text = self.phrase(part) if self.r.random() < (0.5 if self.named else 0.8) else self.sentence(12)
                self.leaf(self.r.choice(["p", "div", "p", "label" if part == "form" else "h2"]), text, False, part in ("advert", "footer") and self.r.random() < 0.3)
        self.out.append(end)

    def article(self) -> None:
        if self.r.random() < 0.85:
            header = self.r.random() < 0.2
            self.out.append("<header>" * header)
            self.leaf("h1", self.sentence(12).strip("."), True)
            self.out.append("</header>" * header)
        for _ in range(self.r.choice([1, 2, 4, 8, 15])):
            kind = self.r.random()
            if self.named and self.r.random() < 0.08:  # an article may speak of such things, too
                self.leaf("p", self.phrase(self.r.choice(list(PHRASES))), True)
            elif kind < 0.75:
                self.leaf("p", self.prose(), True)
            elif kind < 0.82:
                self.leaf(self.r.choice(["h2", "h3"]), self.sentence(8).strip("."), True)
            elif kind < 0.88:
                self.out.append("<ul>")
                for _ in range(self.r.randint(2, 5)):
                    self.leaf("li", self.sentence(15), True, self.r.random() < 0.1)
                self.out.append("</ul>")
            elif kind < 0.92:
                self.leaf(self.r.choice(["blockquote", "pre", "figcaption"]), self.sentence(), True)
            elif kind < 0.95:
                self.out.append("<table><tr>")
                for _ in range(self.r.randint(2, 6)):
                    self.leaf("td", self.sentence(4).strip("."), True)
                self.out.append("</tr></table>")
            elif self.named:
                self.around(self.r.choice(["advert", "side", "share", "form", "notice"]))

    def page(self) -> tuple[str, list[bool]]:
        if self.r.random() < 0.04:  # text without any layout
            for _ in range(self.r.choice([1, 1, 3])):
                self.leaf(self.r.choice(["p", "div"]) if self.labels or self.r.random() < 0.5 else "div", self.prose(), True)
            return "".join(self.out), self.labels
        self.out.append(f"<!DOCTYPE html><html><head><title>{self.sentence()}</title><style>p{{margin:0}}</style></head><body>")
        wrapped = self.r.random() < 0.3
        self.out.append('<div class="page-wrapper">' * wrapped)
        for part in self.r.sample(["notice", "advert", "header", "menu", "menu", "form", "side"], self.r.randint(1, 4)):
            self.around(part)
        end = self.open("main") if self.r.random() < 0.95 else ""
        if self.r.random() < 0.25:
            end = self.open("main") + end
        self.article()
        after = self.r.sample(["share", "side", "comments", "advert", "form", "comments"], self.r.randint(0, 3))
        inside = self.r.random() < 0.4 and self.named
        if inside:
            for part in after:
                self.around(part)
        self.out.append(end)
        for part in ([] if inside else after) + ["footer"] * (self.r.random() < 0.9):
            self.around(part)
        self.out.append("</div>" * wrapped + self.r.choice(["</body></html>", ""]))
        return "".join(self.out), self.labels


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """``n`` pages, each with one label per leaf block."""
    return [Writer(seed * 1_000_003 + k).page() for k in range(n)]
