"""Labelled lines from which the recognizer of private data learns.

All names, numbers and addresses are made up. `{kind:words}` marks private
data; everything else is ordinary text, chosen to hold numbers, dates and
words that look similar.
"""

LINES = """
call me at {phone:555-0142} tonight
Tel. {phone:(030) 555-0199} between nine and five
his number is {phone:555 0173} and he answers late
phone {phone:020 7946 0958} and ask for the desk
fax {phone:(212) 555-0101} or send a letter
Tel: {phone:01 99 00 12 34} le matin
mobile {phone:0171 5550123} nur abends
ring {phone:555-0187}
you can reach us on {phone:(017) 555-0111} every day
telefon {phone:0151 555 0190} bitte
llame al {phone:91 555 01 23} por la tarde
the new phone number is {phone:555-0155} from May
write to {email:anna at example dot com} before noon
mail {email:info (at) example (dot) org} for a copy
contact {email:jo.smith at example dot net} about it
send it to {email:desk [at] example [dot] com}
reach {email:press (at) example (dot) net} any time
mail {email:lee at mail dot example dot org} for help
write to {email:anna (at) example.com} before noon
contact {email:jo.smith [at] example.org} about it
mail {email:info(at)example.net} for a copy
send it to {email:desk[at]example.com} today
{email:tom (at) example.org}
WRITE TO {email:ANNA AT EXAMPLE DOT COM} BEFORE NOON
MAIL {email:INFO (AT) EXAMPLE (DOT) ORG} FOR A COPY
{email:LEE AT EXAMPLE DOT NET}
look (at) the end of the page
THE RED DOT AT THE END OF THE LINE
account {account:DE89 3704 0044 0532 0130 00} at the bank
IBAN {account:GB29 NWBK 6016 1331 9268 19} for the rent
pay to {account:FR14 2004 1010 0505 0001 3M02 606} this week
iban {account:ES91 2100 0418 4502 0005 1332}
transfer it to {account:NL91 ABNA 0417 1643 00} today
Konto {account:DE75512108001245126199} bis Freitag
the town had 12,400 people in 1998 and 9,100 now
version 4.0 came 3 years later than 3.2.1
see pages 112-118 of volume 7
it was signed on 2026-03-02 at 10:15 in the hall
costs 19.99 or 25 dollars in 2 shops
room 404 and gate 12 were closed
they won 3-2 in 1954 and 21-14 in 1960
the years 1914-1918 were hard
look at the dot at the end of line 3
a red dot on the map at noon
order 9807915762804490 was shipped
9000426309966109
the host 192.0.2.10 did not answer
4785380592391135 and 152.0.2.123 were listed
chapter 3. and section 4.0. follow
under the license, version 2.0, of January 2004
a screen of 1920 x 1080 and a ratio of 16:9
between 200 and 300 birds in 2019, 250 in 2020
the code is 24be64439e3e49cf46b2d7c90f3602a3d0b907ff
in 1999 the 3 of them had 1 2 3 or 4 of each
he was at work at eight and at home at five
5 10 15 20 25 30
(c) 2004 by the authors
(1) first, (2) second, (3) third
number 12 is next and number 13 is last
""".strip().splitlines()
