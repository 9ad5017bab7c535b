"""Small pages in usual layouts, made up to learn from.

Elements with the attribute ``main`` hold the page's main text, but for those in them with the attribute ``other``.
"""

PAGES = [
    """<html><head><title>Harbour news</title></head><body><header class="site-header"><a href="/">Harbour news</a>
    <ul class="menu"><li><a href="/a">Start</a></li><li><a href="/b">Sport</a></li></ul></header>
    <nav class="breadcrumb"><a href="/">Home</a> <a href="/b">Town</a></nav>
    <article main><h1>Bridge opens on Monday</h1><p>The new bridge over the river opens on Monday, the town said.</p>
    <p>Work took <b>three years</b> and cost less than planned.<br>Cars may cross from noon.</p>
    <div class="ad" other><p>Cheap tyres for the winter, only this week</p></div><p>Cyclists have a lane of their own.</p>
    <div class="share" other><a href="/s">Share</a> <a href="/m">Mail</a></div></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Ferry stops</a></li></ul></aside>
    <section class="comments"><div class="comment"><p>Finally, I waited for years.</p></div></section>
    <footer>All rights reserved by Harbour news, contact us for questions</footer></body></html>""",
    """<body><div id="cookie-banner" class="cookie consent notice"><p>We use cookies to make this page better for you.</p>
    <button>Accept</button></div><div id="wrapper"><div id="nav" class="navigation"><a href="/1">Recipes</a>
    <a href="/2">Bread</a></div><div id="content" class="post-content" main><h2>Bread without kneading</h2>
    <p>Mix flour, water, salt and a little yeast and leave the dough over night.</p><ul><li>500 g flour</li>
    <li>380 g water</li></ul><div class="related" other><p>Read next how to keep a
    sour dough alive</p></div><p>Bake it in a hot pot the next day.</p><div class="comments" other><p>Mine was too wet.</p>
    </div></div><div class="share social"><p>Share this with
    your friends</p></div><div class="related"><h3>You may also like</h3><p>Soup with leeks</p></div>
    <div id="footer" class="copyright"><p>Copyright by the bakers, imprint and terms</p></div></div></body>""",
    """<body><div class="top login"><form action="/in"><label>Name</label> <input name="n"> Sign in to read more</form></div>
    <div class="ad advert"><p>Buy two pairs of shoes and get one for free today</p></div>
    <main main><h1>A walk along the coast</h1><p>The path starts behind the old lighthouse and follows the cliffs.</p>
    <blockquote>Bring good shoes, says the keeper.</blockquote><p>After two hours you reach a small beach.</p></main>
    <div class="newsletter subscribe"><p>Get our letter every week in your mail box</p></div>
    <div class="widget tags"><a href="/t">coast</a> <a href="/u">walks</a></div></body>""",
    """<body><table class="menu"><tr><td><a href="/x">News</a></td><td><a href="/y">Archive</a></td></tr></table>
    <div class="story-body text" main><p>The museum shows paintings from four countries until the end of May.</p>
    <p>Children get in for free, and there is a tour each Sunday.</p></div>
    <div class="sponsor promo banner"><p>Our partners offer cheap flights to the south</p></div>
    <div class="pagination"><a href="/2">Next page</a></div><div id="disqus" class="replies reply">
    <p>Nice show, I liked the boats.</p><p>Too crowded for me on a Sunday.</p></div></body>""",
    """<body><div class="popup modal alert"><p>Please turn off your blocker to support this page</p></div>
    <div class="search"><form>Search all pages of this site</form></div><section class="entry" main>
    <h1>How clocks were set</h1><p>Before radio, a ball fell from a mast at noon so that ships could set their clocks.</p>
    <pre>12:00 ball falls</pre><form class="newsletter" other><p>Get our letter on old
    clocks</p></form><p>Some ports still keep the custom.</p><nav other><a href="/n">Next</a></nav></section><aside><p>More about ports and masts</p>
    </aside><footer class="footer"><ul><li><a href="/p">Privacy</a></li><li><a href="/i">Imprint</a></li></ul></footer></body>""",
    """<body main><h1>My bees</h1><p>I have kept bees in the garden for ten years.</p><p>In spring they fly to the willows.</p></body>""",
    """<html><body><div><div main><h2>How the lock works</h2><div>A boat enters and the gate behind it closes.</div>
    <div>Then water flows in until both levels meet.</div></div></div><div class="footer">Imprint and contact</div></body></html>""",
    """<body><div id="page"><div main><p>The choir sings old songs from the hills on Friday.</p><table><tr><td>Doors</td><td>19:00</td></tr>
    </table><ul><li>Bring a cushion</li></ul></div></div><div class="cookie notice"><p>This page keeps cookies</p></div></body>""",
]
