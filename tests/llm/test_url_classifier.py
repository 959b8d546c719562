"""The URL classifier on addresses that its training table does not hold.

All addresses are made up for the test or name well-known public sites.  The
classifier's settings were chosen with the first two lists; the other two
were written afterwards, and no word was taken from them."""

from __future__ import annotations

import pytest

from fundbook.llm import urls

UNWANTED = """
gambling-king.biz/ | royal-casino-online.com/en | www.pokerstarz.net/play | slots4you.info/ | mega-jackpots.example.net/spin
bestbettingtips.com/odds | cheap-viagra-pills.ru/buy | paydayloans-now.com/apply | free-porn-tube.net/ | xxxvideos.example.com/watch
torrents-hub.org/top | crackedsoft.net/keygen | winprizes.example.info/claim | live-webcam-girls.com/ | hot-escorts.example.net/berlin
adserver.example.com/click | popunders.net/zone/4 | replica-watches-shop.com/ | onlinebingo.co.uk/join | lottery-winner.biz/claim-bonus
"""
ORDINARY = """
www.gov.uk/browse/tax | bbc.co.uk/sport | racetracks.co.uk/history | en.wikipedia.org/wiki/Moon | www.nhs.uk/conditions/asthma
docs.python.org/3/library/re.html | oldtownbakery.com/menu | www.essexcountycouncil.gov.uk/parks | stanford.edu/research/labs
www.parceltracking.com/help | cityorchestra.org/concerts/2024 | gardeners-corner.net/roses | mathsforum.net/algebra | birdwatching.org.uk/news
localpharmacy.co.uk/opening-hours | railwaymuseum.org/visit | soundtracks.example.com/films | homebrewing.example.net/recipes
weather.example.org/forecast/oslo | www.teachersunion.org/contact | mountainrescue.org/volunteer | booksellers.example.com/poetry
"""

NEW_UNWANTED = """
vegas-roulette.com/play | blackjack-tables.net/ | wagering.example.com/live | www.luckyjackpot.org/en | steroidshop.biz/order
discount-cialis.example.net/ | instantpaydayloan.com/ | sexyadults.example.com/ | nudepics.net/gallery | pornvideo.example.org/7
fullcracked.example.com/photoshop | keygens.net/download | torrentz.example.net/movies | freemoney4u.com/start | spammers.example.com/list
bannerads.example.net/show | fakerolex.com/shop | essaywritingservices.com/prices | bingohall.example.net/ | pokerroom.co.uk/bonus
"""
NEW_ORDINARY = """
www.met.example.gov.uk/forecast | pottery-workshop.com/classes | www.bl.uk/collection | sailing-club.org/races | chess.example.com/openings
nationalparks.org/maps | townhall.example.net/minutes | vegetable-gardens.com/tomatoes | physicsworld.example.com/papers | www.cam.ac.uk/admissions
bicycle-repair.net/brakes | oldmaps.example.org/rome | familydoctor.example.com/flu | cinema-listings.co.uk/tonight | www.savingsbank.com/rates
folkmusic.example.net/songs | rivertrust.org/projects | kindergarten.example.com/meals | bookclub.example.org/june | www.ferries.co.uk/timetable
"""


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(urls.labelled_urls(spark))


@pytest.mark.parametrize("unwanted, ordinary", [(UNWANTED, ORDINARY), (NEW_UNWANTED, NEW_ORDINARY)], ids=["first", "new"])
def test_precision_and_recall(spark, model, unwanted, ordinary):
    rows = [("https://" + a, label) for label, text in ((1, unwanted), (0, ordinary)) for a in text.replace("|", " ").split()]
    judged = urls.filter_urls(spark.createDataFrame(rows, "url string, label int"), (), model).collect()
    hits = [r for r in judged if r.verdict == "block"]
    found = [r for r in hits if r.label]
    assert len(found) >= 0.9 * len(hits), [r.url for r in hits if not r.label]
    assert len(found) >= 0.65 * sum(r.label for r in judged), [r.url for r in judged if r.label and r.verdict == "allow"]
