"""First names by script and gender, from many languages of Europe, the Americas and the Near East and India.

No name is in two groups.  ``Will`` and names of months are left out, because they mostly begin
a sentence or a date.
"""

from __future__ import annotations

FIRST_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adela Adele Adelheid Adriana Adrienne Agata Agatha Agnes Agnieszka Agnès Aicha Aisha Alba Aleksandra Alessandra Alessia Alexandra Alice Alicia
        Alina Aline Alison Allison Alma Amalia Amanda Amber Amelia Amelie Amina Amira Amy Amélie Ana Anaïs Anastasia Andrea Angela Angelica Angelika Angelina Anita
        Anja Anke Anna Annabelle Anne Annett Annette Annie Annika Ann Antje Antoinette Antonella Antonia Anya Ariana Ariane Ashley Astrid Asunción Audrey Aurora Aurélie
        Ava Ayşe Barbara Beata Beatrice Beatriz Begoña Belén Bernadette Berta Bertha Bettina Betty Beverly Bianca Birgit Blanca Bonnie Brenda Brigitta Brigitte Brittany Camila
        Camilla Camille Candela Carina Carla Carmen Carol Carolina Caroline Carolyn Caterina Catherine Cathy Cecilia Celia Celine Chantal Charlotte Chiara Chloe
        Chloé Christa Christiane Christina Christine Cindy Clara Claire Clarissa Claudia Clémence Colette Concepción Consuelo Corinna Corinne Cornelia Cristina Cynthia Céline
        Dagmar Daisy Dana Daniela Danielle Daphne Deborah Debra Delphine Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Dorota Ebba Edith Elena Eleanor Eleonora
        Elif Elisa Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Elodie Elsa Elvira Emilia Emilie Emily Emine Emma Encarnación Erica Erika Esmeralda Esperanza Estelle Esther Eugenia Eva Evelyn
        Eve Ewa Fabienne Fatima Fatma Federica Fernanda Fiona Flora Florence Franca Frances Francesca Francisca Franziska Françoise Frida Frieda Friederike Gabriela Gabriella Gabrielle
        Gemma Geneviève Georgia Geraldine Gerda Gertrud Giorgia Gisela Gisèle Giulia Gloria Grace Greta Gudrun Guadalupe Hana Hanna Hannah Hatice Heather Hedwig Heidi Heike Helen
        Helena Helene Helga Hélène Henrietta Hilda Hildegard Ida Ilona Ilse Imogen Ines Inge Ingeborg Ingrid Inès Inés Irena Irene Irina Iris Irma Irmgard Isabel Isabella Isabelle
        Isla Ivana Ivy Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jeanne Jeannette Jenna Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Johanna Josefa Josefina Josephine
        Josie Joyce Juana Judith Judy Julia Juliana Julie Juliet Juliette Justine Jutta Karen Karin Karina Karla Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathrin
        Kathryn Kathy Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Klara Kristen Kristin Kristina Krystyna Lara Larissa Laura Lauren Laurence Lea Leah Leila Lena Leonie
        Leonor Leticia Leyla Lidia Liliana Lilly Lily Lina Linda Lisa Liv Liza Lola Lorena Loretta Lorraine Louisa Louise Lourdes Lucie Lucia Lucía Lucy Luisa Luise Luna Lydia Léa
        Madeleine Madeline Madison Magda Magdalena Maja Malgorzata Małgorzata Manon Manuela Marcela Margaret Margarita Margarete Margherita Margot Marguerite Maria Mariana Marianne
        Marie Marilyn Marina Marion Marisol Marjorie Marlene Marta Martha Martina Martine Mary María Mathilde Matilda Maureen Maya Megan Melanie Melissa Mercedes Meryem Mia Michaela Michelle
        Mila Milena Mireille Miriam Molly Monica Monika Monique Montserrat Mónica Nadia Nadine Nancy Naomi Natalia Natalie Natasha Nathalie Nicola Nicole Nina Noelia Noemi Nora Norma Nuria Odette Olga
        Olivia Olympia Ottilie Océane Pamela Patricia Patrizia Paola Paula Pauline Penelope Petra Phyllis Pia Pilar Priya Rachel Ramona Raquel Rebecca Regina Renata Renate Renée Rita Roberta
        Rocío Romy Rosa Rosalie Rose Rosemarie Rosemary Rosie Roxana Ruth Sabine Sabrina Sally Samantha Samira Sandra Sara Sarah Scarlett Selma Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simona Simone
        Sofia Sofía Solange Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanna Susanne Suzanne Svenja Svetlana Sylvia Sylvie Tamara Tanja Tanya Tatiana Teresa
        Thérèse Theresa Tiffany Tina Tracy Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica Veronika Verónica Victoria Viktoria Viola Violeta Virginia Virginie Viviana Vivian
        Véronique Waltraud Wendy Wiebke Wilhelmina Yasmin Yolanda Yvette Yvonne Zara Zeynep Zoe Zoé Zofia Zuzana Ángela Élodie Émilie Élise
        """.split(),
    ("latin", "m"): """
        Aaron Abdul Abdullah Abel Abraham Adam Adolfo Adrian Adrien Adrián Ahmed Ahmet Alain Alan Albert Alberto Aldo Alejandro Aleksander Alessandro Alex Alexander Alexandre Alexis Alfonso Alfred
        Alfredo Ali Allan Allen Alvaro Amadou Amir Amit Anders Andreas Andreu Andrew André Andrés Andrzej Andy Angelo Angus Anil Anthony Antoine Anton Antonio António Archie Ariel Armand Armando Armin Arnaud Arne Arnold Arthur
        Arturo Arun Asher Axel Baptiste Barry Bartosz Bastian Bastien Ben Benedikt Benjamin Benjamín Benoît Bernard Bernardo Bernd Bernhard Bert Bill Bjorn Björn Bob Bogdan Boris Brad Bradley Brandon Brian Bruce Bruno Bryan
        Burkhard Caleb Calvin Cameron Carl Carlo Carlos Carsten Cedric Charles Charlie Chris Christian Christoph Christophe Christopher Claude Claudio Clemens Clément Colin Connor Conrad Craig Cristian Cristóbal Curtis Cyril Cédric César
        Damian Damien Dan Daniel Daniele Danny Dario Darren David Davide Dean Denis Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dimitri Dirk Dmitri Dominic Dominik Dominique Donald Douglas Duncan Dustin Dylan
        Eberhard Ed Eddie Edgar Eduard Eduardo Edward Edwin Egon Elias Elijah Elliot Emanuel Emil Emile Emilio Emmanuel Emre Enrico Enrique Enzo Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Etienne Eugene Eugen Evan
        Fabian Fabien Fabio Fabrice Federico Felipe Felix Ferdinand Fernando Filip Finn Florian Francesco Francis Francisco Franco Frank Franz François Fred Frederic Frederick Fredrik Friedrich Fritz Frédéric Félix Gabriel Gareth Gary Gaspard
        Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard Gernot Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregory Grzegorz Guido Guillaume Guillermo Gunther Gustav Gustavo Guy Gérard Günter Günther
        Hakan Hamza Hannes Hans Harald Harold Harry Hartmut Harvey Hassan Hector Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Holger Horst Howard Hubert Hugh Hugo Hussein Héctor Ian Ibrahim Ignacio Igor Ingo Isaac
        Ismael Ivan Iván Jaap Jack Jackson Jacob Jacques Jaime Jake Jakob Jakub James Jamie Jan Janek Jared Jaroslav Jarosław Jason Javier Jay Jean Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Joao João Jochen Joe Joel Johan Johann Johannes
        John Johnny Jon Jonas Jonathan Jordan Jordi Jorge Joseph Josef Joshua José Jose Juan Julian Julien Julio Julián Jules Justin Jérôme Jörg Jürgen Kai Karl Karsten Keith Kenneth Kevin Khalid Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Larry
        Laurent Lawrence Lee Leo Leon Leonard Leonardo Leopold Lewis León Liam Lionel Logan Lorenz Lorenzo Louis Luc Luca Lucas Ludwig Luigi Luis Luiz Lukas Luke Lutz Léo Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcello Marcin Marco
        Marcos Marcus Marek Mario Marius Mark Marko Markus Martin Martín Marvin Mason Massimo Mateo Mateusz Mathias Mathieu Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxim Maxime Maximilian Mehmet Michael Michał Michel Michele Miguel Mihai Mike Mikhail
        Milan Milos Mohamed Mohammad Mohammed Moritz Muhammad Murat Mustafa Nathan Nathaniel Neil Nicholas Nick Nico Nicolas Nicolás Niels Nigel Niklas Nikolai Nikolaus Nikos Nils Noah Noel Norbert Norman Olaf Ole Oleg Oliver Olivier Omar Oscar Oskar Oswald Otto Owen
        Pablo Paolo Pascal Patrice Patrick Patryk Paul Paulo Pavel Paweł Pedro Per Peter Petr Phil Philip Philipp Philippe Phillip Pierre Pieter Piotr Rafael Rafał Rainer Raj Rajesh Ralf Ralph Ramón Randy Raphael Raphaël Raul Ravi Ray Raymond Raúl Reinhard Reinhold René
        Ricardo Riccardo Richard Rick Robert Roberto Robin Rodrigo Roger Roland Rolf Roman Ronald Ross Roy Rubén Rudolf Rupert Russell Ryan Rémi Salvador Salvatore Sam Samir Samuel Sandro Santiago Sanjay Scott Sean Sebastian Sebastián Sebastien Sergei Sergey Sergio Seth
        Shane Shaun Siegfried Simon Sofiane Stanislav Stefan Stefano Steffen Stephan Stephane Stephen Steve Steven Stuart Sven Sébastien Sören Tadeusz Ted Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomas Tomasz Tommy Tomás Tony Torsten
        Travis Tristan Tyler Udo Ulrich Umberto Urs Uwe Valentin Victor Viktor Vincent Vincenzo Vicente Vijay Vladimir Volker Walter Warren Wayne Werner Wilfried Wilhelm William Willi Willy Wojciech Wolfgang Xavier Yann Yannick Yassine Youssef Yusuf Yves Yuri Zachary Álvaro Ángel Éric Óscar
        """.split(),
    ("cyrillic", "f"): """
        Агата Аделина Алевтина Александра Алена Алина Алиса Алла Алёна Анастасия Ангелина Анжела Анна Антонина Анфиса Арина Валентина Валерия Варвара Василиса Вера Вероника Виктория Виолетта Галина Дарина Дарья Диана Дина Ева Евгения
        Евдокия Екатерина Елена Елизавета Жанна Зинаида Злата Зоя Инна Ирина Камила Карина Кира Клавдия Кристина Ксения Лариса Лидия Лилия Любовь Людмила Маргарита Марина Мария Марья Марта Милана Мирослава Надежда Наталия Наталья Нелли Нина
        Оксана Олеся Ольга Полина Раиса Регина Римма Светлана Снежана София Софья Таисия Тамара Татьяна Ульяна Фаина Эльвира Эмма Юлия Яна Ярослава
        """.split(),
    ("cyrillic", "m"): """
        Адам Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артем Артур Артём Афанасий Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Данила
        Денис Дмитрий Евгений Егор Ефим Захар Иван Игнат Игорь Илья Иосиф Кирилл Константин Лев Леонид Максим Марк Марат Матвей Михаил Мстислав Назар Никита Николай Олег Павел Петр Пётр Платон Прохор Радик Ринат Родион Роман Руслан Савелий Семен
        Семён Сергей Станислав Степан Тарас Тимофей Тимур Фёдор Федор Филипп Эдуард Эльдар Юрий Яков Ян Ярослав
        """.split(),
}
