"""Eight small CSV exports for tests. All people, postal codes and titles are synthetic."""

from pathlib import Path

EXPORTS = {
    "age_group": '"id","name"\n1,"Under 18"\n18,"18-24"\n56,"56+"\n',
    "occupations": "id,name\n0,Unspecified\n4,Educator\n13,None\n",
    "genres": "id,name\n1,Western\n2,Comedy\n3,Children's\n4,Horror\n",
    "movies": '''id,title,release_year
10,"Harbor, The",1999
20,"Say ""Hi""",2000
30,Žltý dom,1998
40,Unseen,2002
''',
    "genres_movies": "id,movie_id,genre_id\n1,10,1\n2,10,2\n3,10,2\n4,20,3\n5,20,99\n6,40,1\n",
    "users": """id,age,gender,zip_code,occupation_id
1,18,F,01234,4
2,56,M,99999-1234,13
3,1,M,55555,0
4,30,F,11111,4
""",
    "tags": """id,user_id,movie_id,tags,created_at
1,1,10,witty,2001-01-01 00:00:00
2,2,10,Zany,2002-01-01 00:00:00
3,2,10,witty,2000-06-01 00:00:00
4,1,20,witty,2003-01-01 00:00:00
5,3,20,,2003-02-01 00:00:00
6,3,40,"slow, long",2003-03-01 00:00:00
""",
    "ratings": """id,user_id,movie_id,rating,rated_at
1,1,10,5,2000-12-31 11:59:59
2,2,10,4,2001-01-01 12:00:00
3,4,10,1,2001-01-01 12:00:00
4,1,20,3,2005-01-01 00:00:00
5,3,30,,2000-12-31 23:59:59
6,2,20,2,
7,1,99,3,2000-02-29 00:00:00
""",
}


def write_exports(output_dir: Path, **overrides: str) -> str:
    """Write the eight CSV exports, replacing the content of any table in ``overrides``."""
    output_dir.mkdir(exist_ok=True)
    for table, content in (EXPORTS | overrides).items():
        (output_dir / f"{table}.csv").write_bytes(content.encode())
    return str(output_dir)
