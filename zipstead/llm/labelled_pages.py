"""Invented pages with marked main text, to train the page model.

``data-main`` marks an element as main text and ``data-other`` as page
furniture; both hold for everything inside, until marked otherwise.
"""

_P = "<p>A full sentence of the story, with commas, names and a stop at its end. Then another one follows it.</p>"
_S = "<p>Yes.</p><p>It was short.</p>"
_LINKS = '<ul><li><a href="/a">News</a></li><li><a href="/b">Sports</a></li><li><a href="/c">About us</a></li></ul>'

PAGES = (
    # A blog post in semantic elements.
    f"""<body><header><h1>The Daily Page</h1><p>News for everyone.</p></header><nav>{_LINKS}</nav>
    <main data-main><article><h1>A title</h1>{_P}{_S}{_P}<h2>A part</h2>{_P}<ul><li>First point of the list.</li>
    <li>Second point.</li></ul><blockquote>{_P}</blockquote></article></main>
    <aside><h3>Related</h3>{_LINKS}</aside><footer><p>Copyright the publisher. All rights reserved.</p></footer></body>""",
    # The same roles given by class names only.
    f"""<body><div class="header site-header"><div class="logo">The Page</div></div><div class="menu navigation">{_LINKS}</div>
    <div class="ad advert banner">Buy one now, today only!</div><div class="wrapper"><div class="content main-content" data-main>
    <h1 class="title">A title</h1><div class="post entry text">{_P}{_P}{_S}<table><tr><td>Cell</td><td>12</td></tr></table>
    <pre>some code</pre></div></div><div class="sidebar widget"><h4>Popular</h4>{_LINKS}<p>Subscribe for more.</p></div></div>
    <div class="comments" id="comments"><h3>Comments</h3><div class="comment reply"><p>I liked this story a lot, thanks for it.</p>
    </div></div><div class="footer copyright">Contact. Terms of use.</div></body>""",
    # Furniture inside the article.
    f"""<body><div role="navigation" class="nav breadcrumb">{_LINKS}</div><article data-main><header><h1>A title</h1></header>{_P}
    <div class="ad ads sponsored promo" data-other><p>Buy one now, it is cheap.</p></div>{_P}{_S}
    <div class="share social" data-other>{_LINKS}</div><figure><figcaption>A picture of the place.</figcaption></figure>{_P}
    <aside class="related" data-other><p>More on this: read our other stories.</p></aside>{_P}
    <form class="newsletter subscribe form" data-other><p>Your address</p><button>Send</button></form>
    <section class="comments" data-other><h2>Comments</h2><article class="comment"><p>I do not agree with this at all.</p></article>
    </section></article><footer class="footer"><p>Made by the team.</p></footer></body>""",
    # A notice over the page, and sections.
    f"""<body><div class="cookie consent notice popup modal" role="dialog"><p>We use cookies to make this page better. Accept?</p></div>
    <nav class="nav menu">{_LINKS}</nav><div id="main" data-main><section class="article story body">{_P}{_P}<h3>A part</h3>{_P}{_S}
    <dl><dt>Term</dt><dd>Its meaning.</dd></dl></section></div><form><label>Search</label></form>
    <div class="ad">Cheap flights, and cheap hotels.</div><footer><div class="legal">Terms. Privacy.</div></footer></body>""",
    # A short article between much furniture.
    f"""<body><nav>{_LINKS}</nav><div class="ad">A short advert.</div><div class="alert notice warning"><p>Your browser is old.</p></div>
    <article data-main><h1>Title only.</h1>{_S}</article><div class="comment-list comments"><p>First!</p></div>
    <aside class="sidebar">{_LINKS}<p>About the author of this page.</p></aside><footer>The publisher, and an address.</footer></body>""",
    # Plain paragraphs without any container.
    f"""<body data-main><h1>A title</h1>{_P}{_P}{_S}<div class="ad" data-other>Buy it now.</div>{_P}
    <footer data-other>The end of the page.</footer></body>""",
)
