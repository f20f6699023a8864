SELECT *
FROM (VALUES ('Push', 'chest,shoulders,triceps'), ('Pull', 'back,biceps'),
             ('Legs', 'quads,hamstrings,glutes,calves'),
             ('Upper', 'chest,back,shoulders,biceps,triceps'),
             ('Lower', 'quads,hamstrings,glutes,calves'), ('Chest', 'chest'), ('Back', 'back'),
             ('Shoulders', 'shoulders'), ('Arms', 'biceps,triceps')
     ) AS types (session_type, muscles)
