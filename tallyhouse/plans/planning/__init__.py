"""Planning: user profiles, eligible foods and exercises, schedules, menus and portions."""
