SELECT * FROM brochure_actions WHERE action_type = 'パンフレットがほしい'
