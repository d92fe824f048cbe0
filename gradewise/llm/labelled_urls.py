"""Addresses labelled by hand for the address filter.  All of them are made up, under a reserved ending."""

#: Gambling, medicines without prescription, adult pages, counterfeits, quick loans, pirated software, fake prizes.
BLOCKED = """
https://www.grandpalacecasino.example/welcome-bonus/free-spins https://luckyspin24.example/slots/book-of-gold?aff=8812
http://pokerroom-bonus.example/no-deposit-code.php https://betmaster-vip.example/live-odds/football/today
https://roulette-tricks.example/how-to-win-every-time https://megajackpot777.example/register?ref=tg01
http://sportsbetting-tips.example/sure-win/accumulator https://blackjack-online.example/play-now.html
https://slotmachines-free.example/casino-games/bonus https://bingo-bonuses.example/claim/50-free-spins
https://crypto-casino.example/dice/double-your-coins http://www.bet-on-horses.example/insider-picks.asp?id=3
https://canadian-meds-discount.example/buy-viagra-without-prescription http://rxpills-express.example/order/tramadol-overnight
https://www.cialis-generic.example/cheap-cialis-online.html https://weightloss-miracle.example/burn-fat-fast/order.php
https://discount-pharmacy24.example/xanax-no-rx http://steroids-shop.example/buy-anabolic/cart
https://male-enhancement.example/bigger-in-7-days https://pillstore.example/valium-cheap-shipping
http://onlinedrugstore.example/buy/oxycodone-without-rx https://keto-diet-pills.example/free-trial-bottle
https://hotsinglecams.example/live-sex/rooms http://free-porn-clips.example/watch/milf/2231
https://xxxvideohub.example/category/hardcore https://www.nudegirlsnow.example/gallery/teen-18/7
https://adultdating-tonight.example/meet-local-sluts http://escortservice-city.example/girls/blonde
https://sexchat-live.example/webcam/models?p=4 https://eroticpics.example/nude/amateur.html
http://pornstar-movies.example/download-xxx-dvd https://naughty-wives.example/affair/signup
https://replicawatches-store.example/rolex-replica-cheap http://designerbags-outlet.example/louis-vuitton-90-off
https://www.fake-diploma.example/buy-degree-online https://cheapjerseys-wholesale.example/nike/free-shipping
http://luxury-replicas.example/gucci-belt-sale.html https://buy-passport-online.example/real-documents/order
https://instantpaydayloan.example/apply-now/no-credit-check http://bad-credit-cash.example/get-money-today
https://quick-loans24.example/approved-in-5-minutes https://debt-erase.example/secret-trick/free-quote
https://bitcoin-doubler.example/invest/guaranteed-profit http://forex-millionaire.example/signals/vip-robot
https://earn-money-fast.example/work-from-home/5000-a-week https://crypto-giveaway.example/send-eth-get-double
http://free-cracked-software.example/photoshop-keygen-download https://serialkeys.example/windows-activator-crack.exe
https://torrent-movies-hd.example/free-download/dvdrip http://warezportal.example/games/full-crack-iso
https://watch-movies-free.example/stream/putlocker-hd https://apk-mod-unlimited.example/hack/coins-generator
http://free-robux-generator.example/verify-human https://game-cheats-hack.example/aimbot/download
https://you-won-iphone.example/claim-prize?sid=991 http://survey-rewards.example/free-gift-card/winner
https://account-verify-login.example/secure/update-password.php http://your-pc-infected.example/call-support-now
https://free-vbucks.example/no-survey/generator https://congratulations-winner.example/spin-the-wheel
http://buy-backlinks-cheap.example/seo-package/10000-links https://instagram-followers-buy.example/likes/cheap
https://toplinkdirectory.example/submit-free-link.php?cat=seo http://article-spinner.example/auto-blog/traffic-bot
https://buy-website-traffic.example/cheap-clicks/adsense http://best-ads-network.example/popunder/click?zone=71
https://psychic-love-spells.example/bring-back-ex/order https://get-rich-secret.example/limited-offer/buy-now
https://casino-galaxy.example/en/slots http://www.casinobonus.example/free-spins https://onlinecasino-nevada.example/poker/bonus
https://pokerstars-bonus.example/free/chips http://bettingtips.example/bet/odds https://www.slots-and-poker.example/play
https://viagra-express.example/order http://pharmacy-no-rx.example/pills/cheap https://pills4less.example/buy/viagra
http://cheapmeds.example/order/cialis https://www.xxx-cams.example/live/girls http://porn-videos.example/xxx/free
https://sexdating.example/adult/chat http://www.adultmovies.example/watch/porn https://teen-cams.example/nude/live
https://replica-handbags.example/cheap/gucci http://cheap-replica-shoes.example/nike https://payday-cash.example/loan/apply
http://no-credit-loans.example/instant/cash https://crackedgames.example/keygen/download http://free-keygen.example/crack/serial
https://torrentcrack.example/full/download http://win-free-prizes.example/claim https://freegiftcards.example/winner/claim
http://backlinks-seo.example/buy/links https://cheap-seo-traffic.example/backlinks http://popunder-ads.example/click/track
https://bitcoin-profit-robot.example/invest http://free-bitcoin-giveaway.example/double https://moneyfast.example/get-rich/now
"""

#: Ordinary pages of many kinds.
WANTED = """
https://www.citylibrary.example/opening-hours https://naturalhistorymuseum.example/exhibitions/dinosaurs/
https://en.encyclopedia.example/wiki/Photosynthesis https://de.encyclopedia.example/wiki/Dreissigjaehriger_Krieg
https://fr.encyclopedia.example/wiki/Tour_Eiffel https://es.encyclopedia.example/wiki/Miguel_de_Cervantes
https://www.dailyherald.example/2019/03/14/council-approves-new-bridge http://morningpost.example/politics/election-results-2020
https://www.tagesblatt.example/kultur/theater/premiere-am-samstag.html https://lejournal.example/economie/article-88213.html
https://elperiodico.example/deportes/futbol/cronica-del-partido https://weather.example/forecast/edinburgh?days=7
https://physics.stateuniversity.example/courses/phys201/lecture-notes.pdf https://www.stateuniversity.example/admissions/deadlines
https://people.techinstitute.example/~mkeller/papers/graph-colouring.html https://journalofbotany.example/articles/10/2/117
https://grandmaskitchen.example/recipes/apple-pie https://www.breadandbutter.example/sourdough-starter-guide/
https://cuisine-maison.example/recettes/soupe-a-l-oignon http://kochbuch.example/rezepte/kartoffelsalat
https://mountainhikes.example/trails/ben-nevis-north-face https://slowtravel.example/portugal/ten-days-by-train
https://www.gardeners-corner.example/how-to-prune-roses/ http://beekeeping.example/forum/viewtopic.php?t=4412
https://woodworkers.example/projects/oak-bookshelf https://knittingcircle.example/patterns/winter-scarf
https://docs.webframework.example/en/stable/tutorial/install.html https://developers.mapservice.example/reference/geocoding
https://questions.programmers.example/questions/48213/how-to-sort-a-list-in-place https://git.opentools.example/parser/issues/77
https://linuxusers.example/wiki/Network_configuration http://blog.databasefans.example/2017/11/understanding-indexes.html
https://www.ministryofhealth.example/guidance/vaccination-schedule https://tax.government.example/forms/self-assessment
https://www.townhall.example/services/waste-collection http://mairie-saintmartin.example/vie-locale/marche
https://ayuntamiento.example/tramites/empadronamiento https://www.stadtwerke.example/kundenservice/zaehlerstand
https://generalhospital.example/departments/cardiology https://www.childhealth.example/conditions/chickenpox
https://www.symphonyorchestra.example/season/tickets https://jazzarchive.example/artists/interviews/1959
https://filmreviews.example/reviews/the-last-lighthouse https://bookclub.example/novels/reading-group-questions
https://poetryfoundry.example/poems/autumn-evening http://shortstories.example/authors/m/the-clockmaker
https://chessclub.example/openings/sicilian-defence https://www.rowingclub.example/results/regatta-2018
https://cricketscores.example/matches/day-3-report https://marathontraining.example/plans/beginner-16-weeks
https://www.railways.example/timetable/spring https://cycling-repair.example/brakes/adjusting-cables
https://www.furniturehouse.example/products/dining-table-oak https://bookshop.example/catalogue/history/medieval
https://smallcoffeeroasters.example/shop/ethiopia-250g https://www.electricianstools.example/p/digital-multimeter
https://birdwatchers.example/species/barn-owl https://oceanlife.example/articles/how-whales-sleep
https://www.astronomysociety.example/observing/jupiter-in-march http://geology.example/rocks/metamorphic/slate.html
https://parishchurch.example/history/bell-tower https://familytree.example/surnames/hargreaves
https://www.legaladvice.example/tenancy/deposits-explained https://savingsbank.example/mortgages/calculator
https://teachersroom.example/lesson-plans/fractions-year-5 https://www.primaryschool.example/term-dates
https://languagelearners.example/german/dative-case http://dictionary.example/definition/serendipity
https://old-cameras.example/reviews/rangefinder-1954 https://www.photographers.example/tips/long-exposure
https://dogowners.example/training/recall-in-ten-steps https://vetclinic.example/advice/cat-dental-care
https://www.museumofart.example/exhibitions http://library.county.example/catalogue https://history.university.example/lectures
https://www.recipes.example/soups/tomato http://gardening.example/vegetables/when-to-plant-leeks https://news.example/world/europe
https://blog.mathematics.example/2016/05/prime-numbers http://www.weatherstation.example/records/1987 https://travel.example/norway/fjords
https://science.example/articles/the-origin-of-tides http://www.orchestra.example/concerts https://forum.woodwork.example/threads/2210
https://wiki.astronomy.example/wiki/Neutron_star http://school.example/parents/newsletter https://www.health.example/conditions/asthma
https://theatre.example/en/productions/the-tempest http://www.architects.example/projects/station https://nature.example/fr/oiseaux
https://www.essays.example/on-walking http://railmaps.example/scotland/1950 https://m.newspaper.example/local/story/7715
https://blog.phrasebook.example/de/2015/redewendungen http://cooking.example/es/recetas/tortilla https://www.steamengines.example/models
https://philosophy.example/readings/3 http://www.villagefair.example/programme https://manuals.example/dishwasher/page/14
https://babysleep.example/first-weeks http://www.swimming.example/results https://m.radioplays.example/archive
"""
