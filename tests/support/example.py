"""A synthetic nine-row export, small enough to calculate every expected result by hand."""

from tallyhouse.schema import CSV_HEADERS

EXAMPLE_CSV = f"""{";".join(CSV_HEADERS)}
R1;US;A1;Alpha;2022-01-26;;3;январь 26, 2022, 8:11 PM;;;no;no;Ann;call;Winter;$1,000.00;10;1;1010;;200
R1;US;A1;Alpha;2022-01-26;;3;январь 26, 2022, 8:11 PM;;;no;no;Ann;call;Winter;$1,000.00;10;1;1010;;200
R1;;A1;Alpha;2022-01-26;4/26/2022;3;2022-01-26 20:11;28.01.2022 08:00;;no;Yes;Bob;chat;Winter;900;40;2;940;100;200
R2;CA;B1;Beta;;;;2/3/2022 9:05:00 AM;;;;;Ann;;;550;20;0;570;;
R2;;B1;Beta;;;;2/3/2022;;;;maybe;Cy;;;550;;0;570;;
R3;DE;A1;Alpha;2022-04-10;;1;soon;2022-04-12;;1;t;Cy;call;Spring;300;;0;300;300;
R4;DE;;;;;;2022-04-30T22:30+00;;;0;0;;email;Spring;550;0;;550;;
R5;FR;B1;Beta;;;;;;;n;n;Dee;call;Spring;100;20;0;120;;
;US;A1;Alpha;;;;2022-01-01;;;no;no;Ann;call;Winter;999;0;0;999;;
"""
