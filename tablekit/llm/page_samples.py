"""Labelled pages from which the main-text model learns.

The pages are made up: layouts as sites use them, filled with invented words. In each, the
attribute ``data-main`` marks the element that holds the main text and ``data-other`` what
lies inside it without being part of it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# In the layouts, TEXT stands for a paragraph, TITLE and CAPTION for headings, WORDS for a few words,
# LINKS for a list of links and LINK for one.
BEFORE = [
    '<header class="site-header"><div class="logo">LINK</div><nav class="main-menu">LINKS</nav></header>',
    '<nav>LINKS</nav>', '<nav class="navbar" role="navigation">LINKS</nav>', '<div id="nav">LINKS</div>',
    '<div id="header"><div class="site-title">WORDS</div><div class="menu">LINKS</div></div>',
    '<div class="top-bar"><p>WORDS</p>LINKS</div>', '<ul class="menu">LINKS</ul>', '<header><p>WORDS</p></header>',
    '<table class="navigation"><tr><td>LINK</td><td>LINK</td></tr></table>',
    '<div class="breadcrumbs">LINK LINK WORDS</div>', '<nav aria-label="breadcrumb"><ol>LINKS</ol></nav>',
    '<div class="cookie-notice"><p>SENTENCE SENTENCE</p>LINK</div>', '<div id="cookie-consent" role="dialog">SENTENCE SENTENCE</div>',
    '<div class="notice">SENTENCE</div>', '<div class="alert banner">SENTENCE</div>', '<div class="gdpr privacy-popup"><p>TEXT</p></div>',
    '<div class="ad">SENTENCE</div>', '<div class="ads advertisement">LINK SENTENCE</div>', '<div class="ad-slot sponsored"><p>SENTENCE</p></div>',
    '<form class="search" role="search"><label>WORDS</label></form>', '<form id="login">WORDS<p>WORDS</p></form>',
    '<div class="skip-link">LINK</div>', '<div class="language-switcher">LINKS</div>', '<div class="masthead">WORDS LINK</div>', 'WORDS LINK',
    '<div>LINKS</div>', '<p>LINK LINK</p>',
]
AFTER = [
    '<footer>&copy; WORDS SENTENCE</footer>', '<footer class="site-footer"><p>&copy; 2024 WORDS</p>LINKS</footer>',
    '<div id="footer">&copy; WORDS LINK LINK</div>', '<div class="footer copyright"><p>SENTENCE</p>LINKS</div>',
    '<footer role="contentinfo"><div>LINKS</div><div><p>TEXT</p></div></footer>',
    '<aside>CAPTION<p>SENTENCE</p>LINKS</aside>', '<aside class="sidebar"><div class="widget">CAPTION LINKS</div></aside>',
    '<div id="sidebar"><div class="widget recent-posts">CAPTION LINKS</div><div class="widget"><p>TEXT</p></div></div>',
    '<div class="side-column right"><p>TEXT</p><p>SENTENCE</p></div>', '<div class="related-posts">CAPTION LINKS</div>',
    '<section class="related recommended">CAPTION<p>LINK</p><p>SENTENCE</p></section>',
    '<section id="comments" class="comments">CAPTION<div class="comment"><p>WORDS</p><p>TEXT</p></div><div class="comment"><p>SENTENCE</p></div></section>',
    '<div class="comments-area"><ol class="comment-list"><li class="comment"><div class="comment-author">WORDS</div><div class="comment-body"><p>TEXT</p></div></li></ol></div>',
    '<div id="disqus_thread"><p>SENTENCE</p></div>', '<ul class="comments replies"><li>SENTENCE</li><li>TEXT</li></ul>',
    '<div class="reader-comments discussion"><div class="reply"><p>TEXT</p></div></div>',
    '<form class="newsletter subscribe">CAPTION<p>SENTENCE</p></form>', *['<form action="/comment"><p>WORDS</p><p>SENTENCE</p></form>', '<form>CAPTION<p>SENTENCE</p></form>'] * 3,
    '<div class="newsletter signup"><p>SENTENCE</p></div>', '<div class="share social">LINKS</div>',
    '<div class="promo">CAPTION<p>SENTENCE</p></div>', '<div class="advert">SENTENCE</div>', '<div class="pagination">LINK LINK</div>',
    '<div class="author-bio"><p>SENTENCE</p></div>', '<div class="tags">LINKS</div>', '<div class="popup modal"><p>SENTENCE</p></div>',
    '<div class="disclaimer legal"><p>TEXT</p></div>', '<nav class="pager">LINK LINK</nav>',
]
MAIN = [
    '<article data-main>TITLE BODY</article>', '<article class="post" data-main><header>TITLE</header>BODY</article>',
    '<main data-main>TITLE BODY</main>', '<main><article data-main>TITLE BODY</article></main>',
    '<main id="main"><div class="container"><article data-main>TITLE<div class="entry-content">BODY</div></article></div></main>',
    '<div id="content" data-main>TITLE BODY</div>', '<div class="content" data-main>TITLE BODY</div>',
    '<div class="post" data-main><h2 class="post-title">WORDS</h2><div class="post-body">BODY</div></div>',
    '<div class="article" data-main>TITLE<div class="article-body text">BODY</div></div>',
    '<div class="story" data-main>TITLE<div class="story-body">BODY</div></div>', '<div data-main>TITLE BODY</div>',
    '<div data-main>BODY</div>', '<div id="main-content" role="main" data-main>TITLE<div>BODY</div></div>',
    '<section class="page-content" data-main>TITLE BODY</section>', '<section data-main>TITLE BODY</section>',
    '<table><tr><td data-main>TITLE BODY</td></tr></table>', '<div class="entry" data-main>TITLE BODY</div>',
    '<div itemprop="articleBody" data-main>BODY</div>',
]
INSIDE = [
    '<div class="ad" data-other>SENTENCE</div>', '<aside data-other><p>SENTENCE</p>LINKS</aside>',
    '<div class="share-buttons" data-other>LINKS</div>', '<div class="related" data-other>CAPTION LINKS</div>',
    '<form class="newsletter" data-other><p>SENTENCE</p></form>', '<nav class="toc" data-other>LINKS</nav>',
    '<section class="comments" data-other>CAPTION<div class="comment"><p>TEXT</p></div></section>',
    '<div id="comments" data-other>CAPTION<ol><li>TEXT</li><li>SENTENCE</li></ol></div>',
    '<div class="sponsored promo" data-other><p>SENTENCE</p></div>', '<footer data-other><p>WORDS</p>LINKS</footer>',
    '<div class="advertisement" data-other><p>SENTENCE</p></div>', '<div class="notice" data-other>SENTENCE</div>',
    '<footer class="entry-meta" data-other>WORDS LINK</footer>', '<div class="ads" data-other>LINK</div>',
]
PARTS = ['<p>TEXT</p>'] * 12 + [
    '<p>SENTENCE</p>', '<p>SENTENCE</p>', '<p>WORDS.</p>', '<p>TEXT LINK TEXT</p>', '<p>WORDS LINK WORDS.</p>', '<p>WORDS LINK</p>', '<p>LINK</p>', '<p>SENTENCE &copy; WORDS</p>', '<h2>WORDS</h2>', '<h3>WORDS</h3>', '<blockquote><p>TEXT</p></blockquote>',
    '<ul><li>SENTENCE</li><li>TEXT</li></ul>', '<ol><li>WORDS</li><li>SENTENCE</li></ol>', '<pre>TEXT</pre>',
    '<figure><figcaption>SENTENCE</figcaption></figure>', '<table><tr><th>WORDS</th><td>WORDS</td></tr></table>', '<div><p>TEXT</p></div>',
    'TEXT', '<section><h2>WORDS</h2><p>TEXT</p></section>', '<dl><dt>WORDS</dt><dd>SENTENCE</dd></dl>']
AROUND = [*['PAGE'] * 8, *['<div class="wrapper">PAGE</div>'] * 3, '<div class="site">PAGE</div>', '<div>PAGE</div>', '<div id="page" class="container">PAGE</div>', '<div><div class="row">PAGE</div></div>',
          '<div id="wrap"><div class="columns layout">PAGE</div></div>']


def labelled_pages(count: int = 600, seed: int = 1) -> Iterator[str]:
    """``count`` labelled pages, the same for the same ``seed``."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("abcdefghiklmnoprstuvz", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))

    def sentence() -> str:
        return words(3, 14).capitalize() + rng.choice(".....!?")

    def filled(layout: str) -> str:
        fillings = {
            "BODY": lambda: "".join(rng.choices(PARTS, k=rng.randint(1, 12))) + (rng.choice(INSIDE) if rng.random() < .6 else "")
            + "".join(rng.choices(PARTS, k=rng.randint(0, 4))),
            "LINKS": lambda: "<ul>" + "<li>LINK</li>" * rng.randint(2, 9) + "</ul>", "TITLE": lambda: "<h1>WORDS</h1>", "CAPTION": lambda: rng.choice(["<h2>WORDS</h2>", "<h3>WORDS</h3>", "<h4>WORDS</h4>"]),
            "LINK": lambda: f'<a href="#">{words(1, 4)}</a>', "TEXT": lambda: " ".join(sentence() for _ in range(rng.randint(1, 9))),
            "SENTENCE": sentence, "WORDS": lambda: words(1, 7).capitalize()}
        for name, filling in fillings.items():
            while name in layout:
                layout = layout.replace(name, filling(), 1)
        return layout

    for _ in range(count):
        if rng.random() < .1:  # nothing but the text
            yield filled("<body data-main>TITLE BODY</body>")
            continue
        page = "".join(rng.sample(BEFORE, rng.randint(0, 4))) + rng.choice(MAIN) + "".join(rng.sample(AFTER, rng.randint(0, 5)))
        yield filled(f"<body>{rng.choice(AROUND).replace('PAGE', page)}</body>")
