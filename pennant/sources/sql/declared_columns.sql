-- The declared header of each baseball dataset, with the initials of its columns' types.
SELECT dataset, string_split(header, ',') AS names, types
FROM (VALUES
    ('Batting', 'playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO,IBB,HBP,SH,SF,GIDP',
     'siissiiiiiiiiiiiiiiiii'),
    ('People', 'playerID,birthYear,birthMonth,birthDay,birthCountry,birthState,birthCity,'
        || 'deathYear,deathMonth,deathDay,deathCountry,deathState,deathCity,'
        || 'nameFirst,nameLast,nameGiven,weight,height,bats,throws,debut,finalGame,retroID,bbrefID',
     'siiisssiiissssssiissssss'),
    ('Salaries', 'yearID,teamID,lgID,playerID,salary', 'isssd'),
    ('Schools', 'schoolID,name_full,city,state,country', 'sssss'),
    ('CollegePlaying', 'playerID,schoolID,yearID', 'ssi')
) headers(dataset, header, types)
