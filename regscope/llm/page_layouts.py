"""Labelled pages that the main-text field learns from.

They are made up, each with a layout that is common on the web. An element with
the attribute ``data-main`` holds main text.
"""

LABEL = "data-main"

LONG = ("The river rose during the night, and by morning the lower fields were under water. Nobody in the village "
        "had seen it come so early in the year, and the old bridge was closed before noon.")
SHORT = "Nobody was hurt."
OPEN = "Northgate 6:10 7:10 8:10 Mill Lane 6:18 7:18 8:18 Old Bridge 6:25 7:25 8:25 Harbour 6:40 7:40 8:40"

_TEXTS = {"LONG": LONG, "SHORT": SHORT, "OPEN": OPEN}

_PAGES = """
<html><head><title>High water in the valley</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
<div class="ad">SHORT</div><article data-main><h1>High water in the valley</h1><p>LONG</p><p>SHORT</p><p>LONG</p></article><footer>© 2024 Valley News</footer></body></html>
=====
<html><head><title>A walk</title></head><body><nav><a href="/">Start</a> <a href="/a">About</a></nav><div class="ad banner">LONG</div>
<article data-main><h1>A walk. LONG</h1><p>SHORT</p></article><footer>© Paths · LONG</footer></body></html>
=====
<html><head><title>Notes | words | lists</title></head><body><nav><ul><li><a href="/x">x</a></li></ul></nav><div class="ad">SHORT</div>
<article data-main><h1>Notes</h1><p>Bread</p><p>one | two | three</p><p>Salt</p><p>LONG</p><ul><li>flour</li><li>water</li></ul></article><footer>Contact</footer></body></html>
=====
<html><body><header class="site-header"><div class="logo">Valley News</div><div class="menu"><a href="/">Home</a> <a href="/n">News</a></div></header>
<div class="cookie notice">We use cookies. LONG</div><div class="content" id="main"><div data-main><h1>The bridge</h1><p>LONG</p><h2>Afterwards</h2><p>SHORT</p><p>LONG</p></div>
<div class="comments"><h3>Comments</h3><div class="comment"><p>LONG</p></div><div class="comment"><p>SHORT</p></div></div></div>
<div class="sidebar"><h3>Most read</h3><ul><li><a href="/1">The mill is for sale again</a></li></ul></div><div class="footer">© 2024. All rights reserved.</div></body></html>
=====
<html><body><header><a href="/">Journal</a><p>SHORT</p></header><main><article><div data-main><h1>Harvest</h1><p>LONG</p><blockquote><p>SHORT</p></blockquote><p>LONG</p><pre>a = 1</pre></div>
<aside class="related"><h4>Related</h4><p>LONG</p></aside><section class="comments" id="comments"><h2>3 comments</h2><p>LONG</p><p>SHORT</p></section></article></main>
<aside><p>LONG</p><a href="/2">More</a></aside><footer><p>LONG</p></footer></body></html>
=====
<html><body><div id="header"><h1>The Post</h1></div><div id="nav"><a href="/w">World</a></div><div class="post"><div class="entry-content" data-main><p>LONG</p><p>SHORT</p><table><tr><td>Monday</td><td>12</td></tr></table><p>LONG</p></div>
<div class="share social">Share this</div><form class="newsletter subscribe"><p>Get our letter every week.</p><label>Email</label></form></div><div id="footer"><p>Imprint</p></div></body></html>
=====
<html><body><div class="popup notice warning"><p>LONG</p></div><div class="breadcrumb"><a href="/">Home</a> / News</div><main data-main><h1>Market day</h1><p>SHORT</p><p>LONG</p><p>SHORT</p></main>
<div class="advert ads sponsored promo"><p>LONG</p></div><form><p>SHORT</p><label>Name</label></form><div class="replies"><p>LONG</p></div></body></html>
=====
<html><head><title>Login</title></head><body><nav><a href="/">Home</a></nav><form><p>LONG</p><label>Password</label></form><footer>Help</footer></body></html>
=====
<html><body><article><header><p>By our reporter</p></header><div data-main><h1>Snow</h1><p>LONG</p><p>LONG</p></div><div class="ad"><p>LONG</p></div><div data-main><p>LONG</p><p>SHORT</p></div>
<nav><a href="/3">Next story</a></nav><footer><p>SHORT</p></footer></article></body></html>
=====
<html><head><title>Timetable</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">LONG</div><article data-main><h1>Timetable for the north line</h1>
<p>OPEN</p></article><footer>© Trains · SHORT</footer></body></html>
=====
<html><body><nav><a href="/">Home</a></nav><div class="ad">SHORT</div><article data-main><h1>All stops</h1><p>OPEN OPEN</p><p>OPEN</p></article><footer>© Trains</footer></body></html>
=====
<html><body><p data-main>LONG</p><p data-main>SHORT</p><p data-main>LONG</p></body></html>
"""


def _filled(page: str) -> str:
    for name, text in _TEXTS.items():
        page = page.replace(name, text)
    return page


LAYOUTS = [_filled(page) for page in _PAGES.split("=====")]
