"""A small labelled set of synthetic URLs, used as the URL filter's default training data."""

from pyspark.sql import DataFrame, SparkSession

from forumscope.llm.examples import literal_table

# Site names with a path: gambling, drugs, adult content, advertising networks and scams.
BLOCKED_SITES = """
    best-casino/slots-bonus      online-casino/win-jackpot    casino-royal/free-spins
    lucky-slots/win-big          poker-bonus/play-roulette    sports-bets/live-odds
    easy-bets/free-bonus         top-betting/casino-games     mega-jackpot/lottery-winner
    discount-pills/buy-viagra    diet-pills/buy-cheap         cheap-pharma/cialis-pills
    meds-direct/no-prescription  buy-steroids/cheap-viagra    miracle-cure/order-pills
    adult-cams/live-sex          xxx-tube/porn-videos         free-porn/adult-movies
    hot-escorts/adult-dating     nude-pics/xxx-gallery        sex-chat/hot-singles
    ads-server/click-track       popup-ads/banner-click       pixel-tracker/ads-redirect
    traffic-boost/buy-clicks     link-farm/buy-backlinks      bulk-spam/email-blast
    spam-bot/cheap-followers     seo-spam/link-exchange       payday-loans/fast-cash
    easy-money/get-rich          crypto-doubler/free-bitcoin  claim-prize/win-cash
    replica-watches/fake-brands  warez-crack/free-keygen      pirate-torrent/serial-crack
    gambling-blog/sure-bets      adult-forum/porn-archive     ads-network/tracking-pixel
    pills-shop/weight-loss       spam-mail/phishing-kit       push-ads/adult-traffic
"""

# Benign sites. Many are hard negatives that use a word above harmlessly or as a substring.
ALLOWED_SITES = """
    daily-news/world-politics    city-library/free-books      open-university/online-courses
    science-journal/new-research free-software/user-guide     code-forum/best-answers
    developer-docs/get-started   travel-blog/cheap-flights    family-farm/fresh-recipes
    sports-club/track-results    local-weather/live-forecast  health-clinic/patient-care
    art-museum/photo-gallery     music-school/piano-lessons   home-garden/easy-tips
    history-archive/old-maps     board-games/play-chess       film-review/top-movies
    language-exchange/chat-room  mail-server/email-setup      small-business/money-advice
    book-shop/order-online       essex-council/roads-traffic  sussex-college/video-lectures
    support-center/downloads     craft-forum/new-threads      world-alphabets/learn-letters
    nature-magazine/oil-spills   kitchen-notes/hot-breads     public-radio/direct-link
    team-page/big-win            math-wiki/prize-problems     tech-report/fast-networks
    community-help/about-us      job-board/career-leads       movie-club/videos-archive
"""


def default_examples(spark: SparkSession) -> DataFrame:
    """Return a ``(url, blocked)`` row for every example site."""
    rows = [
        ("https://" + site.replace("/", ".example/"), blocked)
        for sites, blocked in ((BLOCKED_SITES, True), (ALLOWED_SITES, False))
        for site in sites.split()
    ]
    return literal_table(spark, rows, "url string, blocked boolean")
