{{current_tags}}
